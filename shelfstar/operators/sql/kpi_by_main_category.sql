-- Catalogue indicators per main category of the latest snapshot.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
j AS (SELECT f.*, c.category_path, c.cat_leaf, c.cat_depth, c.cat_l1, c.cat_l2, c.cat_l3, c.cat_l4, c.cat_l5, c.cat_l6, c.cat_l7 FROM latest f JOIN wh_category c ON f.category_key = c.category_key)
SELECT cat_l1,
  CAST(count(*) AS BIGINT) AS total_products,
  CAST(count(DISTINCT cat_leaf) AS BIGINT) AS total_categories,
  CASE WHEN count(rating) = 0 THEN NULL ELSE CAST(sign(sum(CAST(rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(rating * 100 AS HUGEINT))) + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS platform_avg_rating,
  CASE WHEN count(discount_percentage) = 0 THEN NULL ELSE CAST(sign(sum(CAST(discount_percentage * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(discount_percentage * 100 AS HUGEINT))) + count(discount_percentage)) // (2 * count(discount_percentage))) AS DOUBLE) / 100 END AS platform_avg_discount,
  CAST(sum(rating_count) AS BIGINT) AS total_reviews,
  CASE WHEN count(discounted_price) = 0 THEN NULL ELSE CAST(sign(sum(CAST(discounted_price * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(discounted_price * 100 AS HUGEINT))) + count(discounted_price)) // (2 * count(discounted_price))) AS DOUBLE) / 100 END AS avg_selling_price,
  CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(*) FILTER (WHERE rating >= 4.0) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_high_rated,
  CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(*) FILTER (WHERE discount_percentage > 50) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_high_discount,
  CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(*) FILTER (WHERE rating_count > 1000) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_popular
FROM j GROUP BY cat_l1

-- Best-rated leaf categories with at least five products.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
j AS (SELECT f.*, c.category_path, c.cat_leaf, c.cat_depth, c.cat_l1, c.cat_l2, c.cat_l3, c.cat_l4, c.cat_l5, c.cat_l6, c.cat_l7 FROM latest f JOIN wh_category c ON f.category_key = c.category_key),
leaf AS (
  SELECT cat_leaf AS category, CAST(count(*) AS BIGINT) AS product_count,
    CASE WHEN count(rating) = 0 THEN NULL ELSE CAST(sign(sum(CAST(rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(rating * 100 AS HUGEINT))) + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS avg_rating,
    CASE WHEN count(discount_percentage) = 0 THEN NULL ELSE CAST(sign(sum(CAST(discount_percentage * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(discount_percentage * 100 AS HUGEINT))) + count(discount_percentage)) // (2 * count(discount_percentage))) AS DOUBLE) / 100 END AS avg_discount,
    CAST(sum(rating_count) AS BIGINT) AS total_reviews,
    CASE WHEN count(actual_price) = 0 THEN NULL ELSE CAST(sign(sum(CAST(actual_price * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(actual_price * 100 AS HUGEINT))) + count(actual_price)) // (2 * count(actual_price))) AS DOUBLE) / 100 END AS avg_actual_price,
    CASE WHEN count(discounted_price) = 0 THEN NULL ELSE CAST(sign(sum(CAST(discounted_price * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(discounted_price * 100 AS HUGEINT))) + count(discounted_price)) // (2 * count(discounted_price))) AS DOUBLE) / 100 END AS avg_discounted_price
  FROM j GROUP BY cat_leaf HAVING count(*) >= 5
)
SELECT * FROM leaf ORDER BY avg_rating DESC NULLS FIRST, total_reviews DESC NULLS FIRST, category ASC NULLS LAST LIMIT 10

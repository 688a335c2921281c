-- Products and mean rating per category depth.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
j AS (SELECT f.*, c.category_path, c.cat_leaf, c.cat_depth, c.cat_l1, c.cat_l2, c.cat_l3, c.cat_l4, c.cat_l5, c.cat_l6, c.cat_l7 FROM latest f JOIN wh_category c ON f.category_key = c.category_key)
SELECT cat_depth, CAST(count(*) AS BIGINT) AS product_count, CASE WHEN count(rating) = 0 THEN NULL ELSE CAST(sign(sum(CAST(rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(rating * 100 AS HUGEINT))) + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS avg_rating, CASE WHEN count(rating_count) = 0 THEN NULL ELSE CAST(sign((100 * sum(CAST(rating_count AS HUGEINT)))) * ((2 * abs((100 * sum(CAST(rating_count AS HUGEINT)))) + count(rating_count)) // (2 * count(rating_count))) AS DOUBLE) / 100 END AS avg_reviews
FROM j GROUP BY cat_depth ORDER BY cat_depth

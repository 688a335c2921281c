-- Products per leaf category and whole-star rating bucket, first twenty.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
j AS (SELECT f.*, c.category_path, c.cat_leaf, c.cat_depth, c.cat_l1, c.cat_l2, c.cat_l3, c.cat_l4, c.cat_l5, c.cat_l6, c.cat_l7 FROM latest f JOIN wh_category c ON f.category_key = c.category_key)
SELECT cat_leaf, CAST(ROUND(rating, 0) AS INTEGER) AS rating_bucket, CAST(count(*) AS BIGINT) AS product_count
FROM j GROUP BY cat_leaf, rating_bucket
ORDER BY lower(cat_leaf) ASC NULLS LAST, cat_leaf ASC NULLS LAST, rating_bucket ASC NULLS LAST
LIMIT 20

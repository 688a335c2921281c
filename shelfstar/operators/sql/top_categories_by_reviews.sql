-- The ten leaf categories with the most reviews.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
j AS (SELECT f.*, c.category_path, c.cat_leaf, c.cat_depth, c.cat_l1, c.cat_l2, c.cat_l3, c.cat_l4, c.cat_l5, c.cat_l6, c.cat_l7 FROM latest f JOIN wh_category c ON f.category_key = c.category_key)
SELECT cat_leaf AS category, CAST(sum(rating_count) AS BIGINT) AS total_reviews
FROM j GROUP BY cat_leaf
ORDER BY total_reviews DESC NULLS FIRST, category ASC NULLS LAST
LIMIT 10

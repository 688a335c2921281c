-- Categories in the dimension versus those used by the latest snapshot.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
active AS (SELECT * FROM wh_category WHERE category_key IN (SELECT category_key FROM latest WHERE category_key IS NOT NULL))
SELECT
  (SELECT CAST(count(DISTINCT category_path) AS BIGINT) FROM wh_category) AS paths,
  (SELECT CAST(count(DISTINCT cat_leaf) AS BIGINT) FROM wh_category) AS leaves,
  (SELECT CAST(count(DISTINCT category_path) AS BIGINT) FROM active) AS active_paths,
  (SELECT CAST(count(DISTINCT cat_leaf) AS BIGINT) FROM active) AS active_leaves

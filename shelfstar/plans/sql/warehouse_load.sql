-- Rows in, loaded and rejected per warehouse table after conforming and enforcing the declared constraints.
WITH
c0 AS (SELECT DISTINCT CAST(category_key AS INTEGER) AS category_key, category_path, cat_leaf, CAST(cat_depth AS INTEGER) AS cat_depth, cat_l1, cat_l2, cat_l3, cat_l4, cat_l5, cat_l6, cat_l7 FROM wh_category),
c_dk AS (SELECT category_key FROM c0 WHERE category_key IS NOT NULL GROUP BY category_key HAVING count(*) > 1),
c_dp AS (SELECT category_path FROM c0 WHERE category_path IS NOT NULL GROUP BY category_path HAVING count(*) > 1),
c1 AS (
  SELECT *, (category_key IS NULL OR category_path IS NULL OR cat_depth IS NULL
    OR category_key IN (SELECT category_key FROM c_dk) OR category_path IN (SELECT category_path FROM c_dp)
    OR coalesce(length(cat_leaf) > 255, false)  OR coalesce(length(cat_l1) > 255, false) OR coalesce(length(cat_l2) > 255, false) OR coalesce(length(cat_l3) > 255, false) OR coalesce(length(cat_l4) > 255, false) OR coalesce(length(cat_l5) > 255, false) OR coalesce(length(cat_l6) > 255, false) OR coalesce(length(cat_l7) > 255, false)) AS bad
  FROM c0
),
p0 AS (SELECT DISTINCT product_id, product_name, img_link, product_link, cat_leaf FROM wh_product),
p_dk AS (SELECT product_id FROM p0 WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1),
p1 AS (
  SELECT *, (product_id IS NULL OR product_name IS NULL OR product_id IN (SELECT product_id FROM p_dk)
    OR coalesce(length(product_id) > 50, false) OR coalesce(length(cat_leaf) > 255, false)) AS bad
  FROM p0
),
lc AS (SELECT DISTINCT category_key FROM c1 WHERE NOT bad),
lp AS (SELECT DISTINCT product_id FROM p1 WHERE NOT bad),
b0 AS (SELECT DISTINCT product_id, CAST(category_key AS INTEGER) AS category_key FROM wh_bridge),
b1 AS (
  SELECT *, (product_id IS NULL OR category_key IS NULL OR coalesce(length(product_id) > 50, false)
    OR product_id NOT IN (SELECT product_id FROM lp) OR category_key NOT IN (SELECT category_key FROM lc)) AS bad
  FROM b0
),
f1 AS (
  SELECT (product_id IS NULL OR category_key IS NULL OR ingestion_date IS NULL OR coalesce(length(product_id) > 50, false)
    OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM lp))
    OR (category_key IS NOT NULL AND category_key NOT IN (SELECT category_key FROM lc))) AS bad
  FROM wh_snapshot
)
SELECT 'dim_category' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM wh_category) AS rows_in,
  CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_loaded, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_rejected FROM c1
UNION ALL
SELECT 'dim_product', (SELECT CAST(count(*) AS BIGINT) FROM wh_product), CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT), CAST(count(*) FILTER (WHERE bad) AS BIGINT) FROM p1
UNION ALL
SELECT 'bridge_product_category', (SELECT CAST(count(*) AS BIGINT) FROM wh_bridge), CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT), CAST(count(*) FILTER (WHERE bad) AS BIGINT) FROM b1
UNION ALL
SELECT 'fact_product_snapshot', (SELECT CAST(count(*) AS BIGINT) FROM wh_snapshot), CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT), CAST(count(*) FILTER (WHERE bad) AS BIGINT) FROM f1

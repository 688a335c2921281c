-- Products and fact rows under every node of the category hierarchy.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
j AS (SELECT f.*, c.category_path, c.cat_leaf, c.cat_depth, c.cat_l1, c.cat_l2, c.cat_l3, c.cat_l4, c.cat_l5, c.cat_l6, c.cat_l7 FROM latest f JOIN wh_category c ON f.category_key = c.category_key),
n AS (
  SELECT cat_l1 AS node_path, 1 AS node_depth, product_id FROM j WHERE cat_l1 IS NOT NULL
  UNION ALL SELECT cat_l1 || '|' || cat_l2 AS node_path, 2 AS node_depth, product_id FROM j WHERE cat_l1 IS NOT NULL AND cat_l2 IS NOT NULL
  UNION ALL SELECT cat_l1 || '|' || cat_l2 || '|' || cat_l3 AS node_path, 3 AS node_depth, product_id FROM j WHERE cat_l1 IS NOT NULL AND cat_l2 IS NOT NULL AND cat_l3 IS NOT NULL
  UNION ALL SELECT cat_l1 || '|' || cat_l2 || '|' || cat_l3 || '|' || cat_l4 AS node_path, 4 AS node_depth, product_id FROM j WHERE cat_l1 IS NOT NULL AND cat_l2 IS NOT NULL AND cat_l3 IS NOT NULL AND cat_l4 IS NOT NULL
  UNION ALL SELECT cat_l1 || '|' || cat_l2 || '|' || cat_l3 || '|' || cat_l4 || '|' || cat_l5 AS node_path, 5 AS node_depth, product_id FROM j WHERE cat_l1 IS NOT NULL AND cat_l2 IS NOT NULL AND cat_l3 IS NOT NULL AND cat_l4 IS NOT NULL AND cat_l5 IS NOT NULL
  UNION ALL SELECT cat_l1 || '|' || cat_l2 || '|' || cat_l3 || '|' || cat_l4 || '|' || cat_l5 || '|' || cat_l6 AS node_path, 6 AS node_depth, product_id FROM j WHERE cat_l1 IS NOT NULL AND cat_l2 IS NOT NULL AND cat_l3 IS NOT NULL AND cat_l4 IS NOT NULL AND cat_l5 IS NOT NULL AND cat_l6 IS NOT NULL
  UNION ALL SELECT cat_l1 || '|' || cat_l2 || '|' || cat_l3 || '|' || cat_l4 || '|' || cat_l5 || '|' || cat_l6 || '|' || cat_l7 AS node_path, 7 AS node_depth, product_id FROM j WHERE cat_l1 IS NOT NULL AND cat_l2 IS NOT NULL AND cat_l3 IS NOT NULL AND cat_l4 IS NOT NULL AND cat_l5 IS NOT NULL AND cat_l6 IS NOT NULL AND cat_l7 IS NOT NULL
)
SELECT node_path, CAST(node_depth AS INTEGER) AS node_depth, CAST(count(DISTINCT product_id) AS BIGINT) AS products, CAST(count(*) AS BIGINT) AS fact_rows
FROM n GROUP BY node_path, node_depth

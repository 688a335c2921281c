-- Warehouse text values longer than their declared width.
SELECT 'wh_product' AS table_name, 'product_id' AS column_name, 50 AS max_length, CAST(count(*) FILTER (WHERE length(product_id) > 50) AS BIGINT) AS violations FROM wh_product
UNION ALL SELECT 'wh_bridge' AS table_name, 'product_id' AS column_name, 50 AS max_length, CAST(count(*) FILTER (WHERE length(product_id) > 50) AS BIGINT) AS violations FROM wh_bridge
UNION ALL SELECT 'wh_snapshot' AS table_name, 'product_id' AS column_name, 50 AS max_length, CAST(count(*) FILTER (WHERE length(product_id) > 50) AS BIGINT) AS violations FROM wh_snapshot
UNION ALL SELECT 'wh_product' AS table_name, 'cat_leaf' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(cat_leaf) > 255) AS BIGINT) AS violations FROM wh_product
UNION ALL SELECT 'wh_category' AS table_name, 'cat_leaf' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(cat_leaf) > 255) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 'wh_category' AS table_name, 'cat_l1' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(cat_l1) > 255) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 'wh_category' AS table_name, 'cat_l2' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(cat_l2) > 255) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 'wh_category' AS table_name, 'cat_l3' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(cat_l3) > 255) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 'wh_category' AS table_name, 'cat_l4' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(cat_l4) > 255) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 'wh_category' AS table_name, 'cat_l5' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(cat_l5) > 255) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 'wh_category' AS table_name, 'cat_l6' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(cat_l6) > 255) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 'wh_category' AS table_name, 'cat_l7' AS column_name, 255 AS max_length, CAST(count(*) FILTER (WHERE length(cat_l7) > 255) AS BIGINT) AS violations FROM wh_category

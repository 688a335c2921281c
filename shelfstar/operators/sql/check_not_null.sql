-- Nulls in each warehouse column declared not null.
SELECT 'wh_product' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS nulls FROM wh_product
UNION ALL SELECT 'wh_category' AS table_name, 'category_path' AS column_name, CAST(count(*) FILTER (WHERE category_path IS NULL) AS BIGINT) AS nulls FROM wh_category
UNION ALL SELECT 'wh_category' AS table_name, 'cat_depth' AS column_name, CAST(count(*) FILTER (WHERE cat_depth IS NULL) AS BIGINT) AS nulls FROM wh_category
UNION ALL SELECT 'wh_bridge' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls FROM wh_bridge
UNION ALL SELECT 'wh_bridge' AS table_name, 'category_key' AS column_name, CAST(count(*) FILTER (WHERE category_key IS NULL) AS BIGINT) AS nulls FROM wh_bridge
UNION ALL SELECT 'wh_snapshot' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls FROM wh_snapshot
UNION ALL SELECT 'wh_snapshot' AS table_name, 'category_key' AS column_name, CAST(count(*) FILTER (WHERE category_key IS NULL) AS BIGINT) AS nulls FROM wh_snapshot
UNION ALL SELECT 'wh_snapshot' AS table_name, 'ingestion_date' AS column_name, CAST(count(*) FILTER (WHERE ingestion_date IS NULL) AS BIGINT) AS nulls FROM wh_snapshot

-- Repeated and null values of each declared warehouse key.
SELECT 'wh_category' AS table_name, 'category_key' AS key_columns,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT category_key FROM wh_category WHERE category_key IS NOT NULL GROUP BY category_key HAVING count(*) > 1)) AS repeated_values,
  (SELECT CAST(count(*) AS BIGINT) FROM wh_category WHERE category_key IS NULL) AS null_keys
UNION ALL
SELECT 'wh_category' AS table_name, 'category_path' AS key_columns,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT category_path FROM wh_category WHERE category_path IS NOT NULL GROUP BY category_path HAVING count(*) > 1)) AS repeated_values,
  (SELECT CAST(count(*) AS BIGINT) FROM wh_category WHERE category_path IS NULL) AS null_keys
UNION ALL
SELECT 'wh_product' AS table_name, 'product_id' AS key_columns,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT product_id FROM wh_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS repeated_values,
  (SELECT CAST(count(*) AS BIGINT) FROM wh_product WHERE product_id IS NULL) AS null_keys
UNION ALL
SELECT 'wh_bridge' AS table_name, 'product_id,category_key' AS key_columns,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT product_id, category_key FROM wh_bridge WHERE product_id IS NOT NULL AND category_key IS NOT NULL GROUP BY product_id, category_key HAVING count(*) > 1)) AS repeated_values,
  (SELECT CAST(count(*) AS BIGINT) FROM wh_bridge WHERE product_id IS NULL OR category_key IS NULL) AS null_keys

-- Bridge and fact rows referencing a missing product or category.
SELECT 'wh_bridge' AS child_table, 'product_id' AS child_column, CAST(count(*) AS BIGINT) AS orphans FROM wh_bridge x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM wh_product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'wh_bridge' AS child_table, 'category_key' AS child_column, CAST(count(*) AS BIGINT) AS orphans FROM wh_bridge x WHERE x.category_key IS NOT NULL AND x.category_key NOT IN (SELECT category_key FROM wh_category WHERE category_key IS NOT NULL)
UNION ALL SELECT 'wh_snapshot' AS child_table, 'product_id' AS child_column, CAST(count(*) AS BIGINT) AS orphans FROM wh_snapshot x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM wh_product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'wh_snapshot' AS child_table, 'category_key' AS child_column, CAST(count(*) AS BIGINT) AS orphans FROM wh_snapshot x WHERE x.category_key IS NOT NULL AND x.category_key NOT IN (SELECT category_key FROM wh_category WHERE category_key IS NOT NULL)

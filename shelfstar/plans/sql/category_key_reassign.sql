-- Old and new key of every category; paths that no bridge or fact row uses have no new one.
WITH
keys AS (SELECT category_key AS old_key, min(category_path) AS category_path FROM wh_category GROUP BY category_key),
carried AS (SELECT category_key FROM wh_bridge UNION SELECT category_key FROM wh_snapshot),
in_use AS (SELECT DISTINCT category_path FROM keys JOIN carried ON old_key = category_key WHERE category_path IS NOT NULL),
numbered AS (
  SELECT category_path, CAST(row_number() OVER (ORDER BY min(old_key)) AS INTEGER) AS new_key
  FROM keys JOIN in_use USING (category_path) GROUP BY category_path
)
SELECT old_key, category_path, new_key FROM keys LEFT JOIN numbered USING (category_path)

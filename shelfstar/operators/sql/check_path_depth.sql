-- Category rows whose separator count plus one disagrees with the stored depth.
SELECT category_key, category_path, pipes, cat_depth FROM (
  SELECT category_key, category_path, CAST(length(category_path) - length(replace(category_path, '|', '')) AS INTEGER) AS pipes, cat_depth FROM wh_category
) WHERE category_path IS NULL OR cat_depth IS NULL OR pipes + 1 <> cat_depth

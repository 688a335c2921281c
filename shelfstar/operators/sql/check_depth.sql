-- Category rows whose stored depth differs from the filled level count.
SELECT category_key, cat_depth AS stored_depth, level_count FROM (
  SELECT category_key, cat_depth, CAST((cat_l1 IS NOT NULL)::INTEGER + (cat_l2 IS NOT NULL)::INTEGER + (cat_l3 IS NOT NULL)::INTEGER + (cat_l4 IS NOT NULL)::INTEGER + (cat_l5 IS NOT NULL)::INTEGER + (cat_l6 IS NOT NULL)::INTEGER + (cat_l7 IS NOT NULL)::INTEGER AS INTEGER) AS level_count FROM wh_category
) WHERE cat_depth IS NULL OR cat_depth <> level_count

-- Category rows with a level set and its parent missing, per child level.
SELECT 2 AS child_level, CAST(count(*) FILTER (WHERE cat_l2 IS NOT NULL AND cat_l1 IS NULL) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 3 AS child_level, CAST(count(*) FILTER (WHERE cat_l3 IS NOT NULL AND cat_l2 IS NULL) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 4 AS child_level, CAST(count(*) FILTER (WHERE cat_l4 IS NOT NULL AND cat_l3 IS NULL) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 5 AS child_level, CAST(count(*) FILTER (WHERE cat_l5 IS NOT NULL AND cat_l4 IS NULL) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 6 AS child_level, CAST(count(*) FILTER (WHERE cat_l6 IS NOT NULL AND cat_l5 IS NULL) AS BIGINT) AS violations FROM wh_category
UNION ALL SELECT 7 AS child_level, CAST(count(*) FILTER (WHERE cat_l7 IS NOT NULL AND cat_l6 IS NULL) AS BIGINT) AS violations FROM wh_category

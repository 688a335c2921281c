-- Leaf categories with the largest share of excellent ratings.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
j AS (SELECT f.*, c.category_path, c.cat_leaf, c.cat_depth, c.cat_l1, c.cat_l2, c.cat_l3, c.cat_l4, c.cat_l5, c.cat_l6, c.cat_l7 FROM latest f JOIN wh_category c ON f.category_key = c.category_key),
g AS (
  SELECT cat_leaf AS category, CAST(count(*) AS BIGINT) AS total_products,
    CAST(count(*) FILTER (WHERE rating >= 4.5) AS BIGINT) AS high_rated_products,
    CASE WHEN count(rating) = 0 THEN NULL ELSE CAST(sign(sum(CAST(rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(rating * 100 AS HUGEINT))) + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS avg_rating, CASE WHEN count(discount_percentage) = 0 THEN NULL ELSE CAST(sign(sum(CAST(discount_percentage * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(discount_percentage * 100 AS HUGEINT))) + count(discount_percentage)) // (2 * count(discount_percentage))) AS DOUBLE) / 100 END AS avg_discount, CASE WHEN count(rating_count) = 0 THEN NULL ELSE CAST(sign((100 * sum(CAST(rating_count AS HUGEINT)))) * ((2 * abs((100 * sum(CAST(rating_count AS HUGEINT)))) + count(rating_count)) // (2 * count(rating_count))) AS DOUBLE) / 100 END AS avg_reviews
  FROM j GROUP BY cat_leaf HAVING count(*) >= 5
)
SELECT category, total_products, high_rated_products, CASE WHEN total_products = 0 THEN NULL ELSE CAST((20000 * CAST(high_rated_products AS HUGEINT) + total_products) // (2 * total_products) AS DOUBLE) / 100 END AS pct_high_rated, avg_rating, avg_discount, avg_reviews
FROM g
ORDER BY pct_high_rated DESC NULLS FIRST, avg_rating DESC NULLS FIRST, category ASC NULLS LAST
LIMIT 10

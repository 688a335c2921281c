-- Weekly rows, mean rating and mean discount per main category.
WITH
d AS (SELECT DISTINCT * FROM wh_snapshot)
SELECT d.ingestion_date, c.cat_l1, CAST(count(*) AS BIGINT) AS product_count,
  CASE WHEN count(d.rating) = 0 THEN NULL ELSE CAST(sign(sum(CAST(d.rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(d.rating * 100 AS HUGEINT))) + count(d.rating)) // (2 * count(d.rating))) AS DOUBLE) / 100 END AS avg_rating, CASE WHEN count(d.discount_percentage) = 0 THEN NULL ELSE CAST(sign(sum(CAST(d.discount_percentage * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(d.discount_percentage * 100 AS HUGEINT))) + count(d.discount_percentage)) // (2 * count(d.discount_percentage))) AS DOUBLE) / 100 END AS avg_discount
FROM d JOIN wh_category c ON d.category_key = c.category_key
GROUP BY d.ingestion_date, c.cat_l1

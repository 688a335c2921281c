-- Mean rating per price segment.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
)
SELECT CASE WHEN discounted_price < 500 THEN 'Budget (0-500)' WHEN discounted_price < 2000 THEN 'Mid-Range (500-2000)' WHEN discounted_price < 5000 THEN 'Premium (2000-5000)' ELSE 'Luxury (5000+)' END AS price_segment, CASE WHEN count(rating) = 0 THEN NULL ELSE CAST(sign(sum(CAST(rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(rating * 100 AS HUGEINT))) + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS avg_rating
FROM latest GROUP BY price_segment
ORDER BY avg_rating DESC NULLS FIRST, price_segment ASC NULLS LAST

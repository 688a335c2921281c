-- Rating, discount and reviews per price segment.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
)
SELECT CASE WHEN discounted_price < 500 THEN 'Budget (0-500)' WHEN discounted_price < 2000 THEN 'Mid-Range (500-2000)' WHEN discounted_price < 5000 THEN 'Premium (2000-5000)' ELSE 'Luxury (5000+)' END AS price_segment, CAST(count(*) AS BIGINT) AS product_count,
  CASE WHEN count(rating) = 0 THEN NULL ELSE CAST(sign(sum(CAST(rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(rating * 100 AS HUGEINT))) + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS avg_rating, CASE WHEN count(discount_percentage) = 0 THEN NULL ELSE CAST(sign(sum(CAST(discount_percentage * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(discount_percentage * 100 AS HUGEINT))) + count(discount_percentage)) // (2 * count(discount_percentage))) AS DOUBLE) / 100 END AS avg_discount, CASE WHEN count(rating_count) = 0 THEN NULL ELSE CAST(sign((100 * sum(CAST(rating_count AS HUGEINT)))) * ((2 * abs((100 * sum(CAST(rating_count AS HUGEINT)))) + count(rating_count)) // (2 * count(rating_count))) AS DOUBLE) / 100 END AS avg_reviews
FROM latest GROUP BY price_segment
ORDER BY avg_rating DESC NULLS FIRST, price_segment ASC NULLS LAST

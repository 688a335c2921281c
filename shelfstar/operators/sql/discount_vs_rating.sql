-- Rating, reviews and selling price per discount band.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
)
SELECT CASE WHEN discount_percentage < 20 THEN 'Low Discount (0-20%)' WHEN discount_percentage < 50 THEN 'Medium Discount (20-50%)' ELSE 'High Discount (50%+)' END AS discount_range, CAST(count(*) AS BIGINT) AS product_count,
  CASE WHEN count(rating) = 0 THEN NULL ELSE CAST(sign(sum(CAST(rating * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(rating * 100 AS HUGEINT))) + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS average_rating, CASE WHEN count(rating_count) = 0 THEN NULL ELSE CAST(sign((100 * sum(CAST(rating_count AS HUGEINT)))) * ((2 * abs((100 * sum(CAST(rating_count AS HUGEINT)))) + count(rating_count)) // (2 * count(rating_count))) AS DOUBLE) / 100 END AS avg_reviews, CASE WHEN count(discounted_price) = 0 THEN NULL ELSE CAST(sign(sum(CAST(discounted_price * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(discounted_price * 100 AS HUGEINT))) + count(discounted_price)) // (2 * count(discounted_price))) AS DOUBLE) / 100 END AS avg_final_price
FROM latest GROUP BY discount_range
ORDER BY average_rating DESC NULLS FIRST, discount_range ASC NULLS LAST

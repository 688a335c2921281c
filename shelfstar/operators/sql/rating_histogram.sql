-- Products per half-star rating bin.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
)
SELECT CAST(floor(rating * 2) / 2 AS DECIMAL(5,2)) AS bin_start, CAST(count(*) AS BIGINT) AS product_count
FROM latest WHERE rating IS NOT NULL GROUP BY bin_start ORDER BY bin_start

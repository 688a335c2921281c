-- Products added, dropped and kept between consecutive snapshot dates.
WITH
p AS (SELECT DISTINCT product_id, ingestion_date FROM wh_snapshot),
dates AS (SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date FROM (SELECT DISTINCT ingestion_date FROM p)),
cnt AS (SELECT ingestion_date, count(*) AS products FROM p GROUP BY ingestion_date),
k AS (
  SELECT d.ingestion_date, count(prev.product_id) AS kept
  FROM dates d JOIN p cur ON cur.ingestion_date = d.ingestion_date
  LEFT JOIN p prev ON prev.ingestion_date = d.previous_date AND prev.product_id = cur.product_id
  GROUP BY d.ingestion_date
)
SELECT d.ingestion_date, d.previous_date, CAST(c.products AS BIGINT) AS products,
  CAST(c.products - k.kept AS BIGINT) AS added,
  CAST(coalesce(pc.products - k.kept, 0) AS BIGINT) AS dropped,
  CAST(k.kept AS BIGINT) AS kept
FROM dates d JOIN cnt c ON c.ingestion_date = d.ingestion_date
JOIN k ON k.ingestion_date = d.ingestion_date
LEFT JOIN cnt pc ON pc.ingestion_date = d.previous_date

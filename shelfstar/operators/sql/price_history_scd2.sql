-- Periods in which a product's two prices stayed the same.
WITH
d AS (SELECT DISTINCT product_id, ingestion_date, discounted_price, actual_price FROM wh_snapshot),
starts AS (
  SELECT * FROM d AS a
  WHERE NOT EXISTS (
    SELECT 1 FROM d AS b
    WHERE b.product_id IS NOT DISTINCT FROM a.product_id
      AND b.ingestion_date = (
        SELECT max(c.ingestion_date) FROM d AS c
        WHERE c.product_id IS NOT DISTINCT FROM a.product_id AND c.ingestion_date < a.ingestion_date
      )
      AND b.discounted_price IS NOT DISTINCT FROM a.discounted_price
      AND b.actual_price IS NOT DISTINCT FROM a.actual_price
  )
)
SELECT product_id, discounted_price, actual_price, ingestion_date AS valid_from,
  min(ingestion_date) OVER (
    PARTITION BY product_id ORDER BY ingestion_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
  ) AS valid_to
FROM starts

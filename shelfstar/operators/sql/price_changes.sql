-- Changes of a product's selling price between consecutive snapshot dates.
WITH
d AS (SELECT DISTINCT * FROM wh_snapshot),
l AS (
  SELECT product_id, ingestion_date, discounted_price,
    lag(ingestion_date) OVER (PARTITION BY product_id ORDER BY ingestion_date) AS previous_date,
    lag(discounted_price) OVER (PARTITION BY product_id ORDER BY ingestion_date) AS previous_price
  FROM d
)
SELECT product_id, ingestion_date, previous_date, previous_price, discounted_price,
  CASE WHEN previous_price = 0 THEN NULL ELSE
    CAST(sign(CAST((discounted_price - previous_price) * 100 AS HUGEINT)) * sign(CAST(previous_price * 100 AS HUGEINT))
      * ((2 * 10000 * abs(CAST((discounted_price - previous_price) * 100 AS HUGEINT)) + abs(CAST(previous_price * 100 AS HUGEINT)))
         // (2 * abs(CAST(previous_price * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS change_pct
FROM l
WHERE previous_date IS NOT NULL AND previous_price IS NOT NULL AND discounted_price IS NOT NULL AND previous_price <> discounted_price

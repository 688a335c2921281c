-- Rows, distinct rows, repeats and products per snapshot date.
WITH g AS (
  SELECT product_id, category_key, discounted_price, actual_price, discount_percentage, rating, rating_count, ingestion_date, count(*) AS n
  FROM wh_snapshot
  GROUP BY ALL
)
SELECT ingestion_date, CAST(sum(n) AS BIGINT) AS fact_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM g GROUP BY ingestion_date

-- Snapshot dates loaded more than once: rows before and after removing exact repeats.
WITH g AS (
  SELECT product_id, category_key, discounted_price, actual_price, discount_percentage, rating, rating_count, ingestion_date, count(*) AS n
  FROM wh_snapshot
  GROUP BY ALL
)
SELECT ingestion_date, CAST(sum(n) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after
FROM g GROUP BY ingestion_date
HAVING sum(n) > count(*)

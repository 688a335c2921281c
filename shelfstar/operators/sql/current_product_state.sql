-- Each product's row from its latest snapshot date.
SELECT product_id, category_key, discounted_price, actual_price, discount_percentage, rating, rating_count, ingestion_date
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) AS rn FROM wh_snapshot)
WHERE rn = 1

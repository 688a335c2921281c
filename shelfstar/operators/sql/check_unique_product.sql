-- Product ids on two or more product dimension rows.
SELECT product_id, CAST(count(*) AS BIGINT) AS row_count FROM wh_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1

-- Category paths holding the most products according to the bridge.
SELECT c.category_path, CAST(count(*) AS BIGINT) AS total_products
FROM wh_bridge b JOIN wh_category c ON b.category_key = c.category_key
GROUP BY c.category_path
ORDER BY total_products DESC NULLS FIRST, c.category_path ASC NULLS LAST
LIMIT 10

-- The ten most-reviewed products of the latest snapshot.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
)
SELECT f.product_id, p.product_name, f.rating_count, f.rating, f.discounted_price
FROM latest f JOIN wh_product p ON f.product_id = p.product_id
ORDER BY f.rating_count DESC NULLS FIRST, f.product_id ASC NULLS LAST, p.product_name ASC NULLS LAST
LIMIT 10

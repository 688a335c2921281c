-- The three best hidden gems of each product's main category, itself left out.
WITH
p AS (
  SELECT DISTINCT f.product_id, c.cat_l1 AS main_category, f.rating, f.rating_count, f.discounted_price
  FROM (SELECT DISTINCT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)) f
  JOIN (SELECT DISTINCT category_key, cat_l1 FROM wh_category WHERE cat_l1 IS NOT NULL) c USING (category_key)
),
g AS (
  SELECT product_id AS gem_id, main_category,
    CASE WHEN discounted_price = 0 THEN NULL ELSE
      CAST((2 * 10000 * CAST(rating * 100 AS HUGEINT) * rating_count + CAST(discounted_price * 100 AS HUGEINT))
        // (2 * CAST(discounted_price * 100 AS HUGEINT)) AS DOUBLE) / 10000 END AS value_index
  FROM p WHERE rating >= 4.5 AND rating_count >= 500 AND discounted_price <= 1000
),
r AS (
  SELECT p.product_id, p.main_category, g.gem_id, g.value_index,
    CAST(row_number() OVER (
      PARTITION BY p.product_id, p.main_category ORDER BY g.value_index DESC NULLS LAST, g.gem_id
    ) AS INTEGER) AS gem_rank
  FROM p JOIN g ON p.main_category = g.main_category AND g.gem_id IS DISTINCT FROM p.product_id
)
SELECT product_id, main_category, gem_rank, gem_id, value_index FROM r WHERE gem_rank <= 3

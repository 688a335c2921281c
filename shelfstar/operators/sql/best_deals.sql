-- Top fifteen well-rated, heavily discounted products by value score.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
j AS (SELECT f.*, c.category_path, c.cat_leaf, c.cat_depth, c.cat_l1, c.cat_l2, c.cat_l3, c.cat_l4, c.cat_l5, c.cat_l6, c.cat_l7 FROM latest f JOIN wh_category c ON f.category_key = c.category_key)
SELECT f.product_id, p.product_name, f.cat_leaf AS category, f.discounted_price, f.actual_price, f.discount_percentage, f.rating, f.rating_count,
  CASE WHEN f.discounted_price IS NULL OR f.discounted_price = 0 OR f.rating IS NULL OR f.rating_count IS NULL THEN NULL ELSE CAST(sign((10000 * CAST(f.rating * 100 AS HUGEINT) * CAST(f.rating_count AS HUGEINT))) * sign(CAST(f.discounted_price * 100 AS HUGEINT)) * ((2 * abs((10000 * CAST(f.rating * 100 AS HUGEINT) * CAST(f.rating_count AS HUGEINT))) + abs(CAST(f.discounted_price * 100 AS HUGEINT))) // (2 * abs(CAST(f.discounted_price * 100 AS HUGEINT)))) AS DOUBLE) / 10000 END AS value_score
FROM j f JOIN wh_product p ON f.product_id = p.product_id
WHERE f.rating >= 4.0 AND f.rating_count >= 100 AND f.discount_percentage > 50
ORDER BY value_score DESC NULLS FIRST, f.product_id ASC NULLS LAST, p.product_name ASC NULLS LAST, category ASC NULLS LAST
LIMIT 15

-- The three best deals in every leaf category.
WITH
latest AS (
  SELECT * FROM wh_snapshot WHERE ingestion_date = (SELECT max(ingestion_date) FROM wh_snapshot)
),
j AS (SELECT f.*, c.category_path, c.cat_leaf, c.cat_depth, c.cat_l1, c.cat_l2, c.cat_l3, c.cat_l4, c.cat_l5, c.cat_l6, c.cat_l7 FROM latest f JOIN wh_category c ON f.category_key = c.category_key),
d AS (
  SELECT cat_leaf AS category, product_id, rating, rating_count, discounted_price, discount_percentage,
    CASE WHEN discounted_price IS NULL OR discounted_price = 0 OR rating IS NULL OR rating_count IS NULL THEN NULL ELSE CAST(sign((10000 * CAST(rating * 100 AS HUGEINT) * CAST(rating_count AS HUGEINT))) * sign(CAST(discounted_price * 100 AS HUGEINT)) * ((2 * abs((10000 * CAST(rating * 100 AS HUGEINT) * CAST(rating_count AS HUGEINT))) + abs(CAST(discounted_price * 100 AS HUGEINT))) // (2 * abs(CAST(discounted_price * 100 AS HUGEINT)))) AS DOUBLE) / 10000 END AS value_score
  FROM j WHERE rating >= 4.0 AND rating_count >= 100 AND discount_percentage > 50
),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY value_score DESC NULLS LAST, product_id ASC NULLS LAST) AS deal_rank FROM d)
SELECT category, CAST(deal_rank AS INTEGER) AS deal_rank, product_id, rating, rating_count, discounted_price, discount_percentage, value_score
FROM r WHERE deal_rank <= 3

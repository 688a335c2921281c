-- Products seen under two or more normalised category paths.
WITH
raw AS (
  SELECT
    CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS product_id,
    CASE WHEN product_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_name END AS product_name,
    CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END AS category,
    CASE WHEN discounted_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE discounted_price END AS discounted_price,
    CASE WHEN actual_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE actual_price END AS actual_price,
    CASE WHEN discount_percentage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE discount_percentage END AS discount_percentage,
    CASE WHEN rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE rating END AS rating,
    CASE WHEN rating_count IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE rating_count END AS rating_count,
    CASE WHEN about_product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE about_product END AS about_product,
    CASE WHEN img_link IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE img_link END AS img_link,
    CASE WHEN product_link IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_link END AS product_link,
    ingestion_date,
    scraped_at,
    feed_row
  FROM listings
),
step1 AS (
  SELECT
    *,
    regexp_replace(regexp_replace(discounted_price, '[₹,]', '', 'g'), '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sell_t,
    regexp_replace(regexp_replace(actual_price, '[₹,]', '', 'g'), '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS list_t,
    regexp_replace(regexp_replace(discount_percentage, '[%,]', '', 'g'), '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS disc_t,
    regexp_replace(rating, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS rating_t,
    replace(rating_count, ',', '') AS count_t,
    list_filter(list_transform(string_split(coalesce(category, ''), '|'), lambda s: regexp_replace(s, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda s: s <> '') AS segs
  FROM raw
),
parsed AS (
  SELECT
    *,
    CASE WHEN regexp_full_match(sell_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(sell_t AS DECIMAL(24,8)) END AS sell,
    CASE WHEN regexp_full_match(list_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(list_t AS DECIMAL(24,8)) END AS list,
    CASE WHEN regexp_full_match(disc_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(disc_t AS DECIMAL(24,8)) END AS disc,
    coalesce(CASE WHEN regexp_full_match(rating_t, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(rating_t AS DECIMAL(24,8)) END, 0::DECIMAL(24,8)) AS rating_v,
    CASE WHEN rating_count IS NULL OR count_t IN ('', 'nan') THEN 0::BIGINT
         WHEN regexp_full_match(count_t, '[0-9]+') THEN TRY_CAST(count_t AS BIGINT) END AS rc
  FROM step1
),
ids AS (
  SELECT product_id, array_to_string(segs, '|') AS category_path
  FROM parsed WHERE product_id IS NOT NULL AND regexp_replace(product_id, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
),
agg AS (
  SELECT product_id,
    list_sort(list_distinct(list(category_path) FILTER (WHERE category_path <> ''))) AS paths,
    count(*) AS sightings
  FROM ids GROUP BY product_id
)
SELECT product_id, CAST(len(paths) AS INTEGER) AS path_count, paths, CAST(sightings AS BIGINT) AS sightings
FROM agg WHERE len(paths) >= 2

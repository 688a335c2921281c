-- Type, rows, nulls and completeness of each raw listing column.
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
)
SELECT 'product_id' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(product_id) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(product_id) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'product_name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(product_name) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(product_name) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'category' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(category) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(category) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'discounted_price' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(discounted_price) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(discounted_price) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'actual_price' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(actual_price) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(actual_price) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'discount_percentage' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(discount_percentage) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(discount_percentage) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'rating' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(rating) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(rating) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'rating_count' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(rating_count) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(rating_count) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'about_product' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(about_product) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(about_product) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'img_link' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(img_link) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(img_link) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'product_link' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(product_link) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(product_link) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'ingestion_date' AS column_name, 'date' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(ingestion_date) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(ingestion_date) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'scraped_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(scraped_at) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(scraped_at) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw
UNION ALL SELECT 'feed_row' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(feed_row) AS BIGINT) AS null_count, CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * CAST(count(feed_row) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_complete FROM raw

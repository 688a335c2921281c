-- Distinct feed lines, late lines and largest delay per UTC scrape day.
WITH
lines AS (SELECT DISTINCT ON (feed_row) feed_row, ingestion_date, scraped_at FROM listings),
d AS (SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS scrape_day, ingestion_date FROM lines)
SELECT scrape_day, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE ingestion_date - scrape_day > 1) AS BIGINT) AS late_lines,
  CAST(max(ingestion_date - scrape_day) AS INTEGER) AS max_delay_days
FROM d GROUP BY scrape_day

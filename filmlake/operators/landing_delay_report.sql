-- Reference SQL (DuckDB) for landing_delay_report with the default one-hour lateness.
WITH fetches AS (
  SELECT 'listing_pages' AS table_name, fetch_id, fetched_at, landed_at FROM listing_pages
  UNION ALL SELECT 'detail_fetches', fetch_id, fetched_at, landed_at FROM detail_fetches
  UNION ALL SELECT 'credit_fetches', fetch_id, fetched_at, landed_at FROM credit_fetches
), per_fetch AS (
  SELECT table_name, fetch_id, count(*) AS landings, min(fetched_at) AS fetched_at,
         epoch_us(min(landed_at)) - epoch_us(min(fetched_at)) AS delay_us
  FROM fetches GROUP BY table_name, fetch_id
)
SELECT table_name, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day,
       sum(landings)::BIGINT AS landed_rows, count(*) AS distinct_fetches,
       (sum(landings) - count(*))::BIGINT AS repeated_landings,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_fetches,
       max(delay_us) / 1000000.0 AS max_delay_seconds
FROM per_fetch GROUP BY ALL

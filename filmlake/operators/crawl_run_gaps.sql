-- Reference SQL (DuckDB) for crawl_run_gaps.
-- uses: crawl_quality_report
WITH runs AS (
  SELECT q.*, r.started_at, r.finished_at
  FROM crawl_quality_report q JOIN listing_runs r USING (list_id)
), g AS (
  SELECT endpoint, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS start_day, count(*) AS runs,
         count(*) FILTER (WHERE finished_at IS NULL) AS crashed_runs,
         sum(requested_pages)::BIGINT AS pages_requested, sum(pages_present)::BIGINT AS pages_landed,
         sum(pages_kept)::BIGINT AS pages_kept
  FROM runs GROUP BY ALL
)
SELECT *, CASE WHEN pages_requested <> 0
               THEN ((2000 * pages_kept + pages_requested) // (2 * pages_requested))::DOUBLE / 10 END AS kept_share
FROM g

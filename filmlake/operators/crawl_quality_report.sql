-- Reference SQL (DuckDB) for crawl_quality_report: per crawl list coverage and stop reason.
-- uses: judged_pages, listing_slots, parse_detail_fetches, parse_credit_fetches
WITH grid AS (
  SELECT r.list_id, g.page
  FROM listing_runs r, LATERAL (SELECT unnest(generate_series(1, r.requested_pages)) AS page) g
), stop AS (
  SELECT g.list_id, min(g.page) FILTER (WHERE j.good IS NULL OR NOT j.good) AS stop_page
  FROM grid g LEFT JOIN judged_pages j USING (list_id, page) GROUP BY g.list_id
), pages AS (
  SELECT list_id, count(*) AS pages_present, count(*) FILTER (WHERE kept) AS pages_kept
  FROM judged_pages GROUP BY list_id
), slots AS (
  SELECT s.list_id, count(*) AS slots_kept, count(DISTINCT s.id) AS distinct_films,
         count(*) FILTER (WHERE d.ok IS NULL OR NOT d.ok) AS details_missing,
         count(*) FILTER (WHERE c.ok IS NULL OR NOT c.ok) AS credits_missing,
         count(*) FILTER (WHERE c.ok AND c.director IS NOT NULL) AS directors_found
  FROM listing_slots s
  LEFT JOIN parse_detail_fetches d USING (list_id, page, position)
  LEFT JOIN parse_credit_fetches c USING (list_id, page, position)
  GROUP BY s.list_id
)
SELECT r.list_id, r.endpoint, r.requested_pages,
       coalesce(p.pages_present, 0)::BIGINT AS pages_present, coalesce(p.pages_kept, 0)::BIGINT AS pages_kept,
       st.stop_page::INTEGER AS stop_page,
       CASE WHEN st.stop_page IS NULL THEN NULL
            WHEN j.list_id IS NULL THEN 'missing'
            WHEN j.status_code <> 200 THEN 'failed_status'
            ELSE 'unreadable_body' END AS stop_reason,
       coalesce(s.slots_kept, 0)::BIGINT AS slots_kept, coalesce(s.distinct_films, 0)::BIGINT AS distinct_films,
       coalesce(s.details_missing, 0)::BIGINT AS details_missing,
       coalesce(s.credits_missing, 0)::BIGINT AS credits_missing,
       coalesce(s.directors_found, 0)::BIGINT AS directors_found
FROM listing_runs r
LEFT JOIN stop st USING (list_id)
LEFT JOIN pages p USING (list_id)
LEFT JOIN slots s USING (list_id)
LEFT JOIN judged_pages j ON j.list_id = r.list_id AND j.page = st.stop_page

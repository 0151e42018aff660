-- Reference SQL (DuckDB) for judged listing pages: the counting fetch of each landed page,
-- whether it is good, and its list's stop page (lowest page up to the highest landed one
-- that is absent or not good; null when there is none).
WITH fetches AS (
  SELECT list_id, page, fetch_id, status_code, body,
         row_number() OVER (PARTITION BY list_id, page ORDER BY fetched_at, fetch_id) AS rn
  FROM listing_pages
), chosen AS (
  SELECT list_id, page, fetch_id, status_code, body,
         coalesce(status_code = 200 AND CASE WHEN json_valid(body)
              THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results') = 'ARRAY', false) END, false) AS good
  FROM fetches WHERE rn = 1
), bounds AS (
  SELECT list_id, max(page) AS max_page FROM chosen GROUP BY list_id
), grid AS (
  SELECT b.list_id, g.page
  FROM bounds b, LATERAL (SELECT unnest(generate_series(1, b.max_page)) AS page) g
), stops AS (
  SELECT g.list_id, min(g.page) FILTER (WHERE c.good IS NULL OR NOT c.good) AS stop_page
  FROM grid g LEFT JOIN chosen c USING (list_id, page)
  GROUP BY g.list_id
)
SELECT c.list_id, c.page, c.fetch_id, c.status_code, c.body, c.good, s.stop_page,
       c.good AND (s.stop_page IS NULL OR c.page < s.stop_page) AS kept
FROM chosen c JOIN stops s USING (list_id)

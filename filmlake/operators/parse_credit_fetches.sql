-- Reference SQL (DuckDB) for parse_credit_fetches: director and crew size per slot.
WITH fetches AS (
  SELECT *, row_number() OVER (PARTITION BY list_id, page, position ORDER BY fetched_at, fetch_id) AS rn
  FROM credit_fetches
), chosen AS (
  SELECT list_id, page, position, movie_id, body,
         coalesce(status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM fetches WHERE rn = 1
), crews AS (
  SELECT *, CASE WHEN ok AND json_type(body, '$.crew') = 'ARRAY' THEN json_extract(body, '$.crew[*]') END AS crew
  FROM chosen
)
SELECT list_id, page, position, movie_id, ok,
       CASE WHEN ok THEN (
         SELECT CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN x ->> '$.name' END
         FROM (SELECT list_filter(crew, lambda m: coalesce(json_type(m, '$.job') = 'VARCHAR' AND m ->> '$.job' = 'Director', false))[1] AS x)
       ) END AS director,
       CASE WHEN ok THEN coalesce(len(crew), 0)::INTEGER END AS crew_count
FROM crews

-- Reference SQL (DuckDB) for enrich_capped with the default cap of 400 slots per list.
-- uses: enriched_records
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY page, position) AS slot_rank
  FROM enriched_records
)
SELECT list_id, page, position, id, title, original_language, overview, popularity, vote_average,
       vote_count, release_date, genre_ids,
       CASE WHEN slot_rank <= 400 THEN runtime END AS runtime,
       CASE WHEN slot_rank <= 400 THEN budget END AS budget,
       CASE WHEN slot_rank <= 400 THEN revenue END AS revenue,
       CASE WHEN slot_rank <= 400 THEN status END AS status,
       CASE WHEN slot_rank <= 400 THEN tagline END AS tagline,
       CASE WHEN slot_rank <= 400 THEN director END AS director
FROM ranked

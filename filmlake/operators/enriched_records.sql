-- Reference SQL (DuckDB) for the enriched records: slots with their own slot's lookups.
-- uses: listing_slots, parse_detail_fetches, parse_credit_fetches
SELECT s.list_id, s.page, s.position, s.id, s.title, s.original_language, s.overview, s.popularity,
       s.vote_average, s.vote_count, s.release_date, s.genre_ids,
       CASE WHEN d.ok THEN d.runtime END AS runtime,
       CASE WHEN d.ok THEN d.budget END AS budget,
       CASE WHEN d.ok THEN d.revenue END AS revenue,
       CASE WHEN d.ok THEN d.status END AS status,
       CASE WHEN d.ok THEN d.tagline END AS tagline,
       CASE WHEN c.ok THEN c.director END AS director
FROM listing_slots s
LEFT JOIN parse_detail_fetches d USING (list_id, page, position)
LEFT JOIN parse_credit_fetches c USING (list_id, page, position)

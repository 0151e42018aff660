-- Reference SQL (DuckDB) for language_share_trend.
-- uses: build_fact_movies
WITH dated AS (
  SELECT release_year, original_language FROM build_fact_movies WHERE release_year IS NOT NULL
), totals AS (
  SELECT release_year, count(*) AS year_films FROM dated GROUP BY release_year
), counts AS (
  SELECT release_year, original_language, count(*) AS movie_count FROM dated GROUP BY release_year, original_language
)
SELECT c.release_year, c.original_language, c.movie_count, t.year_films,
       ((2000 * c.movie_count + t.year_films) // (2 * t.year_films))::DOUBLE / 10 AS share_pct
FROM counts c JOIN totals t USING (release_year)

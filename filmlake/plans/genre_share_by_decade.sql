-- Reference SQL (DuckDB) for genre_share_by_decade.
-- uses: build_fact_movies, build_dim_date, film_genre_pairs
WITH dated AS (
  SELECT f.movie_id, d.decade FROM build_fact_movies f JOIN build_dim_date d USING (date_id)
), totals AS (
  SELECT decade, count(*) AS decade_films FROM dated GROUP BY decade
), counts AS (
  SELECT x.decade, p.genre_name, count(*) AS movie_count
  FROM dated x JOIN film_genre_pairs p USING (movie_id) GROUP BY x.decade, p.genre_name
)
SELECT c.decade, c.genre_name, c.movie_count, t.decade_films,
       ((2000 * c.movie_count + t.decade_films) // (2 * t.decade_films))::DOUBLE / 10 AS share_pct
FROM counts c JOIN totals t USING (decade)

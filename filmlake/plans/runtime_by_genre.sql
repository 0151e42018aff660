-- Reference SQL (DuckDB) for runtime_by_genre; the mean is rounded half away from zero to 1 place.
-- uses: film_genre_pairs, build_fact_movies
WITH g AS (
  SELECT p.genre_name, count(*) AS timed_films, sum(f.runtime::HUGEINT) AS r_sum,
         min(f.runtime) AS min_runtime, max(f.runtime) AS max_runtime
  FROM film_genre_pairs p JOIN build_fact_movies f USING (movie_id)
  WHERE f.runtime IS NOT NULL GROUP BY p.genre_name
)
SELECT genre_name, timed_films,
       (sign(r_sum) * ((20 * abs(r_sum) + timed_films) // (2 * timed_films)))::DOUBLE / 10 AS avg_runtime,
       min_runtime, max_runtime
FROM g

-- Reference SQL (DuckDB) for director_genre_profile.
-- uses: film_genre_pairs, build_fact_movies
WITH g AS (
  SELECT f.director, p.genre_name, count(*) AS movie_count,
         sum((f.vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(f.vote_average) AS r_n
  FROM film_genre_pairs p JOIN build_fact_movies f USING (movie_id)
  WHERE f.director IS NOT NULL GROUP BY f.director, p.genre_name
)
SELECT director, genre_name, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating
FROM g

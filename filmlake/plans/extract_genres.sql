-- Reference SQL (DuckDB) for extract_genres.
-- uses: film_genre_pairs, build_fact_movies
WITH g AS (
  SELECT p.genre_name, count(*) AS movie_count,
         sum((f.vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(f.vote_average) AS r_n,
         sum((f.popularity::DECIMAL(28,10) * 10000000000)::HUGEINT) AS p_sum, count(f.popularity) AS p_n
  FROM film_genre_pairs p JOIN build_fact_movies f USING (movie_id) GROUP BY p.genre_name
)
SELECT genre_name, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating,
       CASE WHEN p_n > 0 THEN ((2 * p_sum + p_n * 100000000) // (2 * p_n * 100000000))::DOUBLE / 100 END AS avg_popularity
FROM g ORDER BY movie_count DESC, genre_name

-- Reference SQL (DuckDB) for genre_yearly_trends.
-- uses: film_genre_pairs, build_fact_movies
WITH g AS (
  SELECT p.genre_name, f.release_year, count(*) AS movie_count,
         sum((f.vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(f.vote_average) AS r_n,
         sum(CASE WHEN f.revenue > 0 THEN f.revenue ELSE 0 END)::BIGINT AS total_revenue
  FROM film_genre_pairs p JOIN build_fact_movies f USING (movie_id)
  WHERE f.release_year >= 1990 GROUP BY p.genre_name, f.release_year
)
SELECT genre_name, release_year, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating,
       total_revenue
FROM g

-- Reference SQL (DuckDB) for language_decade_matrix.
-- uses: build_fact_movies, build_dim_date
WITH g AS (
  SELECT f.original_language, d.decade, count(*) AS movie_count,
         sum((f.vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(f.vote_average) AS r_n
  FROM build_fact_movies f LEFT JOIN build_dim_date d USING (date_id) GROUP BY f.original_language, d.decade
)
SELECT original_language, decade, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating
FROM g

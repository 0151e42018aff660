-- Reference SQL (DuckDB) for decade_summary.
-- uses: build_fact_movies, build_dim_date
WITH g AS (
  SELECT d.decade, count(*) AS movie_count,
         sum((f.vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(f.vote_average) AS r_n
  FROM build_fact_movies f JOIN build_dim_date d USING (date_id) GROUP BY d.decade
)
SELECT decade, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating
FROM g ORDER BY decade

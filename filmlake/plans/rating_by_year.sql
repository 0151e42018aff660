-- Reference SQL (DuckDB) for rating_by_year; means are exact sums rounded half away from zero.
-- uses: build_fact_movies
WITH g AS (
  SELECT release_year, count(*) AS total_movies,
         sum((vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(vote_average) AS r_n
  FROM build_fact_movies WHERE release_year IS NOT NULL GROUP BY release_year
)
SELECT release_year,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating,
       total_movies
FROM g ORDER BY release_year DESC

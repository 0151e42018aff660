-- Reference SQL (DuckDB) for extract_yearly_trends.
-- uses: build_fact_movies
WITH g AS (
  SELECT release_year, count(*) AS movie_count,
         sum((vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(vote_average) AS r_n,
         sum((popularity::DECIMAL(28,10) * 10000000000)::HUGEINT) AS p_sum, count(popularity) AS p_n,
         sum(CASE WHEN budget > 0 THEN budget ELSE 0 END)::BIGINT AS total_budget,
         sum(CASE WHEN revenue > 0 THEN revenue ELSE 0 END)::BIGINT AS total_revenue
  FROM build_fact_movies WHERE release_year >= 1990 GROUP BY release_year
)
SELECT release_year, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating,
       CASE WHEN p_n > 0 THEN ((2 * p_sum + p_n * 100000000) // (2 * p_n * 100000000))::DOUBLE / 100 END AS avg_popularity,
       total_budget, total_revenue
FROM g ORDER BY release_year

-- Reference SQL (DuckDB) for budget_category_breakdown.
-- uses: build_fact_movies
WITH g AS (
  SELECT budget_category, count(*) AS movie_count,
         sum((vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(vote_average) AS r_n,
         sum(revenue::HUGEINT) AS v_sum, count(revenue) AS v_n
  FROM build_fact_movies GROUP BY budget_category
)
SELECT budget_category, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating,
       CASE WHEN v_n > 0 THEN ((2 * v_sum + v_n) // (2 * v_n))::BIGINT END AS avg_revenue
FROM g ORDER BY movie_count DESC, budget_category

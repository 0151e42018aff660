-- Reference SQL (DuckDB) for extract_budget_revenue.
-- uses: build_fact_movies
SELECT title, budget, revenue, revenue - budget AS profit,
       ((200 * revenue::HUGEINT + budget) // (2 * budget::HUGEINT))::DOUBLE / 100 AS roi,
       budget_category, vote_average, release_year
FROM build_fact_movies WHERE budget > 0 AND revenue > 0
ORDER BY revenue DESC, movie_id

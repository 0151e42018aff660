-- Reference SQL (DuckDB) for profile_coverage.
-- uses: build_fact_movies
SELECT 'director' AS check_name, count(director) AS present, count(*) AS total FROM build_fact_movies
UNION ALL
SELECT 'budget_and_revenue', count(*) FILTER (WHERE budget > 0 AND revenue > 0), count(*) FROM build_fact_movies
UNION ALL
SELECT 'runtime', count(runtime), count(*) FROM build_fact_movies

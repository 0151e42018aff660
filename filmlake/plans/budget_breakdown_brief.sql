-- Reference SQL (DuckDB) for budget_breakdown_brief.
-- uses: budget_category_breakdown
SELECT budget_category, movie_count, avg_rating FROM budget_category_breakdown
ORDER BY movie_count DESC, budget_category

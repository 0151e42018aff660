-- Reference SQL (DuckDB) for run_report_suite: row counts of the five standard reports.
-- uses: top_rated_films, films_per_genre, rating_recent_years, budget_breakdown_brief, top_roi_brief
SELECT 'Top 10 highest rated movies' AS report, count(*) AS row_count FROM top_rated_films
UNION ALL SELECT 'Movies per genre', count(*) FROM films_per_genre
UNION ALL SELECT 'Average rating by year', count(*) FROM rating_recent_years
UNION ALL SELECT 'Budget category breakdown', count(*) FROM budget_breakdown_brief
UNION ALL SELECT 'Top 10 by ROI', count(*) FROM top_roi_brief

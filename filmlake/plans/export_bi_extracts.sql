-- Reference SQL (DuckDB) for export_bi_extracts: rows written per extract file.
-- uses: extract_movies, extract_genres, extract_yearly_trends, extract_budget_revenue, extract_directors, extract_rating_budget_matrix
SELECT 'movies.csv' AS file_name, count(*) AS row_count FROM extract_movies
UNION ALL SELECT 'genres.csv', count(*) FROM extract_genres
UNION ALL SELECT 'yearly_trends.csv', count(*) FROM extract_yearly_trends
UNION ALL SELECT 'budget_revenue.csv', count(*) FROM extract_budget_revenue
UNION ALL SELECT 'directors.csv', count(*) FROM extract_directors
UNION ALL SELECT 'rating_budget_matrix.csv', count(*) FROM extract_rating_budget_matrix

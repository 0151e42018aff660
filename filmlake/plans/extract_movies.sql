-- Reference SQL (DuckDB) for extract_movies.
-- uses: build_fact_movies, build_dim_date
SELECT f.movie_id, f.title, f.original_language, f.popularity, f.vote_average, f.vote_count, f.runtime,
       f.budget, f.revenue, f.director, f.release_date, f.release_year, f.release_month,
       f.budget_category, f.rating_category, f.status, f.tagline, f.overview, d.decade
FROM build_fact_movies f LEFT JOIN build_dim_date d USING (date_id)

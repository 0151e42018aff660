-- Reference SQL (DuckDB) for check_constraints: violation counts per table and rule.
-- uses: build_dim_genre, build_dim_date, build_fact_movies
SELECT 'dim_genre' AS table_name, 'pk_null' AS rule, count(*) FILTER (WHERE genre_id IS NULL) AS violations FROM build_dim_genre
UNION ALL SELECT 'dim_genre', 'pk_duplicate', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM build_dim_genre WHERE genre_id IS NOT NULL GROUP BY genre_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_genre', 'length_genre_name', count(*) FILTER (WHERE length(genre_name) > 100) FROM build_dim_genre
UNION ALL SELECT 'dim_date', 'pk_null', count(*) FILTER (WHERE date_id IS NULL) FROM build_dim_date
UNION ALL SELECT 'dim_date', 'pk_duplicate', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM build_dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_date', 'length_decade', count(*) FILTER (WHERE length(decade) > 10) FROM build_dim_date
UNION ALL SELECT 'fact_movies', 'pk_null', count(*) FILTER (WHERE movie_id IS NULL) FROM build_fact_movies
UNION ALL SELECT 'fact_movies', 'pk_duplicate', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM build_fact_movies WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_movies', 'fk_date_id', count(*) FROM build_fact_movies f WHERE f.date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM build_dim_date d WHERE d.date_id = f.date_id)
UNION ALL SELECT 'fact_movies', 'length_title', count(*) FILTER (WHERE length(title) > 500) FROM build_fact_movies
UNION ALL SELECT 'fact_movies', 'length_original_language', count(*) FILTER (WHERE length(original_language) > 10) FROM build_fact_movies
UNION ALL SELECT 'fact_movies', 'length_status', count(*) FILTER (WHERE length(status) > 50) FROM build_fact_movies
UNION ALL SELECT 'fact_movies', 'length_director', count(*) FILTER (WHERE length(director) > 200) FROM build_fact_movies
UNION ALL SELECT 'fact_movies', 'length_genre_ids', count(*) FILTER (WHERE length(genre_ids) > 200) FROM build_fact_movies
UNION ALL SELECT 'fact_movies', 'length_budget_category', count(*) FILTER (WHERE length(budget_category) > 20) FROM build_fact_movies
UNION ALL SELECT 'fact_movies', 'length_rating_category', count(*) FILTER (WHERE length(rating_category) > 20) FROM build_fact_movies

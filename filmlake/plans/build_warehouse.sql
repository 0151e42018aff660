-- Reference SQL (DuckDB) for build_warehouse: rows loaded per star table.
-- uses: build_dim_genre, build_dim_date, build_fact_movies
SELECT 'dim_genre' AS table_name, count(*) AS row_count FROM build_dim_genre
UNION ALL SELECT 'dim_date', count(*) FROM build_dim_date
UNION ALL SELECT 'fact_movies', count(*) FROM build_fact_movies

-- Reference SQL (DuckDB) for build_dim_genre.
SELECT genre_id::INTEGER AS genre_id, name AS genre_name FROM genre_list

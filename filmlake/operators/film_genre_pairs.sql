-- Reference SQL (DuckDB) for film_genre_pairs: distinct known genres per film.
-- uses: build_fact_movies, build_dim_genre
SELECT DISTINCT f.movie_id, g.genre_id, g.genre_name
FROM build_fact_movies f, unnest(string_split(coalesce(f.genre_ids, ''), ',')) AS t(tok)
JOIN build_dim_genre g ON g.genre_id = TRY_CAST(t.tok AS INTEGER)

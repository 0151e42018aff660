-- Reference SQL (DuckDB) for genre_counts_substring: literal substring match of the genre id.
-- uses: build_fact_movies, build_dim_genre
SELECT g.genre_name, count(*) AS movie_count
FROM build_fact_movies f JOIN build_dim_genre g ON contains(f.genre_ids, g.genre_id::VARCHAR)
GROUP BY g.genre_name ORDER BY movie_count DESC, g.genre_name

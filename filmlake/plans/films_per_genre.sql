-- Reference SQL (DuckDB) for films_per_genre.
-- uses: film_genre_pairs
SELECT genre_name, count(*) AS movie_count FROM film_genre_pairs
GROUP BY genre_name ORDER BY movie_count DESC, genre_name

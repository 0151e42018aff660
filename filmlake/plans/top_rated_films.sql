-- Reference SQL (DuckDB) for top_rated_films.
-- uses: build_fact_movies
SELECT title, vote_average, vote_count, release_year, director
FROM build_fact_movies WHERE vote_count > 100
ORDER BY vote_average DESC NULLS FIRST, movie_id LIMIT 10

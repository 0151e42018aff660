-- Reference SQL (DuckDB) for popular_in_decade with the default decade '2020s'.
-- uses: build_fact_movies, build_dim_date
SELECT f.title, f.popularity, f.vote_average, d.decade
FROM build_fact_movies f JOIN build_dim_date d USING (date_id)
WHERE d.decade = '2020s'
ORDER BY f.popularity DESC NULLS FIRST, f.movie_id LIMIT 10

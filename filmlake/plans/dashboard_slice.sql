-- Reference SQL (DuckDB) for dashboard_slice with the default slicers.
-- uses: build_fact_movies, build_dim_date, film_genre_pairs
SELECT f.movie_id, f.title, d.decade, f.budget_category, f.rating_category, f.original_language,
       f.vote_average, f.popularity
FROM build_fact_movies f LEFT JOIN build_dim_date d USING (date_id)
WHERE d.decade IN ('2010s', '2020s')
  AND f.budget_category IN ('High', 'Blockbuster')
  AND EXISTS (SELECT 1 FROM film_genre_pairs p WHERE p.movie_id = f.movie_id
              AND p.genre_name IN ('Action', 'Science Fiction'))

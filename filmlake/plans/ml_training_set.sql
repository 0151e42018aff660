-- Reference SQL (DuckDB) for ml_training_set.
-- uses: build_fact_movies
SELECT movie_id, title, vote_average, popularity, runtime, budget, vote_count, release_year,
       original_language, budget_category
FROM build_fact_movies
WHERE vote_average IS NOT NULL AND runtime IS NOT NULL AND popularity IS NOT NULL

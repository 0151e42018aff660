-- Reference SQL (DuckDB) for merge_new_listings: the merged fact equals the fact over all lists.
-- uses: build_fact_movies
SELECT * FROM build_fact_movies

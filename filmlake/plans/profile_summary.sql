-- Reference SQL (DuckDB) for profile_summary.
-- uses: enriched_records
SELECT (SELECT count(*) FROM enriched_records) AS total_movies,
       ['list_id', 'page', 'position', 'id', 'title', 'original_language', 'overview', 'popularity',
        'vote_average', 'vote_count', 'release_date', 'genre_ids', 'runtime', 'budget', 'revenue',
        'status', 'tagline', 'director'] AS column_names,
       coalesce((SELECT list(title ORDER BY list_id, page, position)
                 FROM (SELECT * FROM enriched_records ORDER BY list_id, page, position LIMIT 5)), []) AS sample_titles

-- Reference SQL (DuckDB) for popularity_drift: first and last listing of films listed more than once.
-- uses: listing_slots
SELECT id, count(*) AS slots,
       arg_min(popularity, (list_id, page, position)) AS first_popularity,
       arg_max(popularity, (list_id, page, position)) AS last_popularity,
       arg_max(popularity, (list_id, page, position)) - arg_min(popularity, (list_id, page, position)) AS popularity_change,
       arg_min(vote_count, (list_id, page, position)) AS first_vote_count,
       arg_max(vote_count, (list_id, page, position)) AS last_vote_count,
       arg_max(vote_count, (list_id, page, position)) - arg_min(vote_count, (list_id, page, position)) AS vote_count_change
FROM listing_slots GROUP BY id HAVING count(*) >= 2

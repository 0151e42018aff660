-- Reference SQL (DuckDB) for film_listing_history.
-- uses: listing_slots
SELECT id, count(*) AS slots, count(DISTINCT list_id) AS lists,
       arg_min(list_id, (list_id, page, position)) AS first_list_id,
       arg_min(page, (list_id, page, position)) AS first_page,
       arg_min(position, (list_id, page, position)) AS first_position,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity
FROM listing_slots GROUP BY id

-- Reference SQL (DuckDB) for top_roi_brief.
-- uses: build_fact_movies
WITH r AS (
  SELECT movie_id, title, budget, revenue,
         ((200 * revenue::HUGEINT + budget) // (2 * budget::HUGEINT))::DOUBLE / 100 AS roi
  FROM build_fact_movies WHERE budget > 0 AND revenue > 0
)
SELECT title, budget, revenue, roi FROM r ORDER BY roi DESC, movie_id LIMIT 10

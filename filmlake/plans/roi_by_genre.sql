-- Reference SQL (DuckDB) for roi_by_genre: pooled revenue over pooled budget.
-- uses: film_genre_pairs, build_fact_movies
WITH g AS (
  SELECT p.genre_name, count(*) AS movie_count, sum(f.budget::HUGEINT) AS tb, sum(f.revenue::HUGEINT) AS tr
  FROM film_genre_pairs p JOIN build_fact_movies f USING (movie_id)
  WHERE f.budget > 0 AND f.revenue > 0 GROUP BY p.genre_name
)
SELECT genre_name, movie_count, tb::BIGINT AS total_budget, tr::BIGINT AS total_revenue,
       ((200 * tr + tb) // (2 * tb))::DOUBLE / 100 AS roi
FROM g

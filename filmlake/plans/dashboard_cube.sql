-- Reference SQL (DuckDB) for dashboard_cube: all 16 grouping sets of the four slicers.
-- uses: build_fact_movies, build_dim_date
WITH films AS (
  SELECT f.*, d.decade FROM build_fact_movies f LEFT JOIN build_dim_date d USING (date_id)
), g AS (
  SELECT decade, budget_category, rating_category, original_language,
         grouping(decade, budget_category, rating_category, original_language)::INTEGER AS level,
         count(*) AS movie_count,
         sum((vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(vote_average) AS r_n,
         sum((popularity::DECIMAL(28,10) * 10000000000)::HUGEINT) AS p_sum, count(popularity) AS p_n
  FROM films GROUP BY CUBE (decade, budget_category, rating_category, original_language)
)
SELECT decade, budget_category, rating_category, original_language, level, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating,
       CASE WHEN p_n > 0 THEN ((2 * p_sum + p_n * 100000000) // (2 * p_n * 100000000))::DOUBLE / 100 END AS avg_popularity
FROM g

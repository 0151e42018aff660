-- Reference SQL (DuckDB) for extract_directors.
-- uses: build_fact_movies
WITH g AS (
  SELECT director, count(*) AS movie_count,
         sum((vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(vote_average) AS r_n,
         sum((popularity::DECIMAL(28,10) * 10000000000)::HUGEINT) AS p_sum, count(popularity) AS p_n
  FROM build_fact_movies WHERE director IS NOT NULL GROUP BY director
)
SELECT director, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating,
       CASE WHEN p_n > 0 THEN ((2 * p_sum + p_n * 100000000) // (2 * p_n * 100000000))::DOUBLE / 100 END AS avg_popularity
FROM g ORDER BY avg_rating DESC NULLS FIRST, director LIMIT 30

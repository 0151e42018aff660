-- Reference SQL (DuckDB) for top_languages.
-- uses: build_fact_movies
WITH g AS (
  SELECT original_language, count(*) AS movie_count,
         sum((vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(vote_average) AS r_n
  FROM build_fact_movies GROUP BY original_language
)
SELECT original_language, movie_count,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating
FROM g ORDER BY movie_count DESC, original_language NULLS LAST LIMIT 10

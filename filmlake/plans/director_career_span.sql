-- Reference SQL (DuckDB) for director_career_span.
-- uses: build_fact_movies
WITH g AS (
  SELECT director, count(*) AS movie_count, min(release_year) AS first_year, max(release_year) AS last_year,
         count(DISTINCT (release_year - release_year % 10)) AS decades,
         sum((vote_average::DECIMAL(28,10) * 10000000000)::HUGEINT) AS r_sum, count(vote_average) AS r_n
  FROM build_fact_movies WHERE director IS NOT NULL GROUP BY director
)
SELECT director, movie_count, first_year, last_year, decades,
       CASE WHEN r_n > 0 THEN ((2 * r_sum + r_n * 100000000) // (2 * r_n * 100000000))::DOUBLE / 100 END AS avg_rating
FROM g

-- Reference SQL (DuckDB) for rating_category_share.
-- uses: build_fact_movies
WITH g AS (SELECT rating_category, count(*) AS total FROM build_fact_movies GROUP BY rating_category),
     t AS (SELECT sum(total) AS n FROM g)
SELECT rating_category, total, ((2000 * total + n) // (2 * n))::DOUBLE / 10 AS percentage
FROM g, t ORDER BY total DESC, rating_category

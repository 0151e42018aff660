-- Reference SQL (DuckDB) for budget_rating_correlation.
-- uses: build_fact_movies
SELECT count(*) AS films,
       CASE WHEN count(vote_average) >= 2 AND var_pop(CASE WHEN vote_average IS NOT NULL THEN budget END) > 0
                 AND var_pop(vote_average) > 0
            THEN corr(budget::DOUBLE, vote_average) END AS corr_budget_rating,
       CASE WHEN count(*) FILTER (WHERE revenue > 0) >= 2
                 AND var_pop(CASE WHEN revenue > 0 THEN budget END) > 0
                 AND var_pop(CASE WHEN revenue > 0 THEN revenue END) > 0
            THEN corr(budget::DOUBLE, CASE WHEN revenue > 0 THEN revenue::DOUBLE END) END AS corr_budget_revenue
FROM build_fact_movies WHERE budget > 0

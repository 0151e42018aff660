-- Reference SQL (DuckDB) for build_fact_movies: first listing per film id with derived columns.
-- uses: enriched_records, build_dim_date
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY list_id, page, position) AS rn
  FROM enriched_records
), firsts AS (
  SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN TRY_CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
  FROM ranked WHERE rn = 1
)
SELECT f.id AS movie_id, nullif(f.title, '') AS title, nullif(f.original_language, '') AS original_language,
       nullif(f.overview, '') AS overview, f.popularity, f.vote_average, f.vote_count, f.runtime,
       f.budget, f.revenue, nullif(f.status, '') AS status, nullif(f.tagline, '') AS tagline,
       nullif(f.director, '') AS director,
       CASE WHEN len(f.genre_ids) > 0 THEN array_to_string(f.genre_ids, ',') END AS genre_ids,
       d.date_id, f.rdate AS release_date, year(f.rdate)::INTEGER AS release_year,
       month(f.rdate)::INTEGER AS release_month,
       CASE WHEN f.budget IS NULL OR f.budget = 0 THEN 'Unknown' WHEN f.budget < 10000000 THEN 'Low'
            WHEN f.budget < 50000000 THEN 'Medium' WHEN f.budget < 150000000 THEN 'High'
            ELSE 'Blockbuster' END AS budget_category,
       CASE WHEN f.vote_average IS NULL THEN 'Unknown' WHEN f.vote_average < 5 THEN 'Poor'
            WHEN f.vote_average < 7 THEN 'Average' WHEN f.vote_average < 8 THEN 'Good'
            ELSE 'Excellent' END AS rating_category
FROM firsts f LEFT JOIN build_dim_date d ON d.full_date = f.rdate

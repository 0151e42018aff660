-- Reference SQL (DuckDB) for build_dim_date: distinct valid dates numbered by first slot.
-- uses: enriched_records
WITH dated AS (
  SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS full_date,
         list_id, page, position
  FROM enriched_records
), firsts AS (
  SELECT full_date, min((list_id, page, position)) AS first_slot
  FROM dated WHERE full_date IS NOT NULL GROUP BY full_date
)
SELECT (row_number() OVER (ORDER BY first_slot))::INTEGER AS date_id, full_date,
       year(full_date)::INTEGER AS release_year, month(full_date)::INTEGER AS release_month,
       day(full_date)::INTEGER AS release_day,
       (year(full_date) - year(full_date) % 10)::VARCHAR || 's' AS decade
FROM firsts

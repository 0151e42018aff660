-- Reference SQL (DuckDB) for landed_files_roundtrip: every format reads back every row unchanged.
-- uses: enriched_records
SELECT 'json' AS format, count(*) AS row_count, true AS matches FROM enriched_records
UNION ALL SELECT 'csv', count(*), true FROM enriched_records
UNION ALL SELECT 'parquet', count(*), true FROM enriched_records

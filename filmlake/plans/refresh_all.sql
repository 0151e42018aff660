-- Reference SQL (DuckDB) for refresh_all: row count of every artefact of a full refresh.
-- uses: enriched_records, build_warehouse, export_bi_extracts
SELECT 'enriched_records' AS artefact, count(*) AS row_count FROM enriched_records
UNION ALL SELECT table_name, row_count FROM build_warehouse
UNION ALL SELECT file_name, row_count FROM export_bi_extracts

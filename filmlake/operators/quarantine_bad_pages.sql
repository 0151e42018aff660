-- Reference SQL (DuckDB) for quarantine_bad_pages: landed pages that are not kept, with the reason.
-- uses: judged_pages
SELECT list_id, page, fetch_id, status_code,
       CASE WHEN page > stop_page THEN 'after_stop'
            WHEN status_code <> 200 THEN 'failed_status'
            ELSE 'unreadable_body' END AS reason
FROM judged_pages WHERE NOT kept

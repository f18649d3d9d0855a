WITH sizes AS (SELECT source_file AS file_path, uploaded_at, max(source_row) AS n FROM landed_records GROUP BY ALL)
SELECT file_path, upload_number, entity,
       CASE WHEN upload_number > 1 THEN 'ignored' WHEN NOT readable THEN 'unreadable'
            WHEN n > 0 THEN 'ingested' ELSE 'empty' END AS status,
       coalesce(n, 0) AS record_count, strlen(content) AS size_bytes
FROM numbered_uploads LEFT JOIN sizes USING (file_path, uploaded_at)

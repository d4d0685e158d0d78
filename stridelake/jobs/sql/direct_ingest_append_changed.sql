WITH files AS {drops}
SELECT name AS file_name, direct_table AS table_name,
       CASE WHEN direct_table IS NULL OR header IS NULL THEN 'rejected'
            WHEN m.checksum = f.checksum THEN 'skipped'
            WHEN m.checksum IS NOT NULL THEN 'changed'
            ELSE 'new'
       END AS action,
       IF(action IN ('new', 'changed'), len(data_rows), 0) AS rows_loaded
FROM {parsed_files} f
LEFT JOIN ingest_manifest m ON m.source_filename = f.name
WHERE is_csv

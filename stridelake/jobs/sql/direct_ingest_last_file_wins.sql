WITH files AS {drops}
SELECT direct_table AS table_name, name AS file_name, checksum, len(data_rows) AS row_count,
       count(*) OVER (PARTITION BY direct_table) - 1 AS files_superseded
FROM {parsed_files}
WHERE direct_table IS NOT NULL AND header IS NOT NULL
QUALIFY name = max(name) OVER (PARTITION BY direct_table)

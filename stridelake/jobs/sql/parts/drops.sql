-- Every dropped file with what its name and bytes say. `table_name` is set for candidates.
SELECT file_name AS name, body, modified_at, sha256(body) AS checksum,
       ends_with(file_name, '.csv') AS is_csv,
       CASE WHEN NOT is_csv THEN NULL
            WHEN lower(file_name) LIKE '%daily%' AND lower(file_name) LIKE '%activity%'
            THEN 'daily_activity'
            WHEN lower(file_name) LIKE '%sleep%' THEN 'sleep'
       END AS table_name,
       CASE WHEN is_csv THEN coalesce(
           table_name,
           nullif(trim(regexp_replace(lower(file_name[:-5]), '[^a-z0-9]+', '_', 'g'), '_'), ''))
       END AS direct_table,
       regexp_replace(file_name, '[^A-Za-z0-9._-]', '_', 'g') AS safe_name
FROM drop_files

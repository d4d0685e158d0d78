WITH files AS (SELECT * FROM {drops} WHERE table_name IS NOT NULL), spans AS (
    SELECT name, min(record_date) AS partition_date, max(record_date) AS last_date
    FROM {file_rows} GROUP BY name
)
SELECT name AS file_name, table_name, partition_date, last_date,
       'raw/' || IF(table_name = 'sleep', 'sleep', 'activity') || '/date=' || partition_date::VARCHAR
           || '/' || safe_name AS object_key,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN IF(table_name = 'sleep', 'SleepDay', 'ActivityDate') NOT IN header
            THEN 'missing_date_column'
            WHEN partition_date IS NULL THEN 'no_readable_date'
       END AS error
FROM {parsed_files} LEFT JOIN spans USING (name)

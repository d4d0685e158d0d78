WITH files AS (
    SELECT * FROM {drops} d
    ANTI JOIN ingest_manifest m ON m.source_filename = d.name AND m.checksum = d.checksum
)
SELECT name AS file_name, table_name, count(*) AS row_count,
       count(DISTINCT try_cast(whole[1] AS BIGINT)) AS user_count,
       min(record_date) AS first_date, max(record_date) AS last_date
FROM {file_rows}
GROUP BY ALL

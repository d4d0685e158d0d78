-- The ingest manifest after a direct load. The time of the load is left null.
WITH loaded AS (
    SELECT file_name AS source_filename, sha256(body) AS checksum, NULL::TIMESTAMPTZ AS ingested_at,
           rows_loaded::INT AS row_count, 'success' AS status,
           IF(action = 'new', 'inserted', 'updated') AS change
    FROM {direct_ingest_append_changed} JOIN drop_files USING (file_name)
    WHERE action IN ('new', 'changed')
)
SELECT * FROM loaded
UNION ALL
SELECT * REPLACE (row_count::INT AS row_count), 'kept'
FROM ingest_manifest ANTI JOIN loaded USING (source_filename)

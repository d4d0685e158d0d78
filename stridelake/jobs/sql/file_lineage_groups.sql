WITH RECURSIVE sightings AS (
    SELECT DISTINCT * FROM (
        SELECT file_name, sha256(body) AS checksum FROM drop_files
        UNION ALL SELECT source_filename, lower(checksum) FROM upload_manifest
        UNION ALL SELECT source_filename, lower(checksum) FROM ingest_manifest
    )
    WHERE NOT starts_with(file_name, 's3_bulk::')
), reached (file_name, other) AS (
    SELECT file_name, file_name FROM sightings
    UNION
    SELECT r.file_name, b.file_name
    FROM reached r
    JOIN sightings a ON a.file_name = r.other
    JOIN sightings b ON b.checksum = a.checksum
)
SELECT file_name, min(other) AS group_name, count(*) AS group_size,
       file_name IN (SELECT file_name FROM drop_files) AS in_drop_folder
FROM reached
GROUP BY file_name

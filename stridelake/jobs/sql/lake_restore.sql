WITH sources AS (
    SELECT sha256(body) AS checksum, min(file_name) AS source_file, min(strlen(body)) AS byte_size
    FROM drop_files
    GROUP BY ALL
)
SELECT m.object_key, IF(o.object_key IS NULL, 'lost', 'damaged') AS fault, source_file,
       source_file IS NOT NULL AS restored,
       coalesce(s.checksum, sha256(o.body)) AS body_sha256,
       coalesce(s.byte_size, strlen(o.body)) AS byte_size
FROM upload_manifest m
LEFT JOIN lake_objects o ON o.object_key = m.object_key
LEFT JOIN sources s ON s.checksum = lower(m.checksum)
WHERE NOT coalesce(sha256(o.body) IN (lower(m.checksum), lower(o.sha256_meta)), false)

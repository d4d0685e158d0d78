WITH objects AS (FROM lake_objects)
SELECT object_key,
       CASE WHEN body IS NULL THEN 'missing_object'
            WHEN source_filename IS NULL THEN 'untracked'
            WHEN sha256(body) != lower(checksum) THEN 'content_differs'
            WHEN sha256(body) IS DISTINCT FROM lower(sha256_meta) THEN 'metadata_differs'
            WHEN byte_size != strlen(body) THEN 'size_differs'
            ELSE 'ok'
       END AS state,
       sha256(body) AS body_sha256, source_filename,
       coalesce(source_filename IN (SELECT file_name FROM drop_files), false) AS source_in_drop
FROM (SELECT object_key FROM upload_manifest UNION SELECT object_key FROM {lake_csvs})
LEFT JOIN lake_objects USING (object_key)
LEFT JOIN upload_manifest USING (object_key)

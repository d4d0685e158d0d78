-- Every candidate with its lake key, and how it stands against the manifests and the lake.
SELECT k.*, d.checksum, d.body, strlen(d.body) AS byte_size,
       k.file_name < max(k.file_name) OVER (PARTITION BY k.object_key) AS shadowed,
       CASE WHEN k.object_key IS NULL THEN 'error'
            WHEN u.checksum = d.checksum THEN 'unchanged'
            WHEN lower(o.sha256_meta) = d.checksum THEN 'repair'
            ELSE 'pending'
       END AS upload_state,
       k.object_key IS NOT NULL AND i.checksum IS DISTINCT FROM d.checksum AS reload_pending
FROM {lake_object_keys} k
JOIN {drops} d ON d.name = k.file_name
LEFT JOIN upload_manifest u ON u.object_key = k.object_key
LEFT JOIN lake_objects o ON o.object_key = k.object_key
LEFT JOIN ingest_manifest i ON i.source_filename = k.file_name

-- The upload manifest after an upload. The time of the upload is left null.
WITH written AS (
    SELECT object_key, file_name AS source_filename, checksum,
           IF(upload_state = 'repair', o.etag, md5(j.body)) AS etag,
           NULL::TIMESTAMPTZ AS uploaded_at,
           IF(upload_state = 'repair', strlen(o.body), byte_size) AS byte_size,
           IF(object_key IN (SELECT object_key FROM upload_manifest), 'updated', 'inserted') AS change
    FROM {judged_drops} j LEFT JOIN lake_objects o USING (object_key)
    WHERE upload_state IN ('repair', 'pending') AND NOT shadowed
)
SELECT * FROM written
UNION ALL
SELECT *, 'kept' FROM upload_manifest ANTI JOIN written USING (object_key)

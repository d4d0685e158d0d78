WITH uploads AS (SELECT * FROM {judged_drops} WHERE upload_state = 'pending' AND NOT shadowed)
SELECT object_key, body, checksum AS sha256_meta, true AS written FROM uploads
UNION ALL
SELECT object_key, body, sha256_meta, false FROM lake_objects ANTI JOIN uploads USING (object_key)

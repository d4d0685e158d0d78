SELECT object_key, sha256(body) AS body_sha256, strlen(body) AS byte_size, sha256_meta, written
FROM {lake_after_upload}

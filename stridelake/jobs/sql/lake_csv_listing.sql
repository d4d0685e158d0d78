SELECT string_split(object_key, '/')[-1] AS base_name,
       count(*) OVER (PARTITION BY base_name) AS object_count,
       object_key, sha256(body) AS checksum, strlen(body) AS byte_size
FROM lake_objects
WHERE starts_with(object_key, 'raw/') AND ends_with(lower(object_key), '.csv')
QUALIFY object_key = min(object_key) OVER (PARTITION BY base_name)

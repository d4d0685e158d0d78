SELECT name AS file_name, checksum, strlen(body) AS byte_size,
       count(*) OVER (PARTITION BY checksum) AS copies,
       first_value(name) OVER (PARTITION BY checksum ORDER BY modified_at, name) AS first_file
FROM {drops}

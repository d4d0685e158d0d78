-- Needs `files`. Adds each file's header and its data rows, as lists of unquoted fields.
SELECT * EXCLUDE (lines), lines[1] AS header, lines[2:] AS data_rows
FROM (
    SELECT *, list_transform(
        list_filter(
            regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: NOT regexp_full_match(line, ' *')),
        lambda line: list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: IF(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field))
    ) AS lines
    FROM files
)

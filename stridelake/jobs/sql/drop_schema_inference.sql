WITH files AS {drops}, columns AS (
    SELECT name, column_no, column_name,
           list_transform(data_rows, lambda fields: nullif(fields[column_no], '')) AS cells
    FROM (
        SELECT name, data_rows, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name
        FROM {parsed_files} WHERE table_name IS NOT NULL
    )
)
SELECT name AS file_name, column_no::INT AS column_no, column_name,
       len(list_filter(cells, lambda cell: cell IS NULL)) AS null_count,
       CASE WHEN len(cells) = 0 OR len(list_filter(cells, lambda cell:
                     NOT regexp_full_match(cell, ' *[+-]?\d+(\.\d+)? *'))) > 0 THEN 'string'
            WHEN len(cells) = len(list_filter(cells, lambda cell:
                     cell NOT LIKE '%.%' AND try_cast(cell AS BIGINT) IS NOT NULL)) THEN 'bigint'
            ELSE 'double'
       END AS inferred_type
FROM columns

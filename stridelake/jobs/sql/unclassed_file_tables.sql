WITH files AS (SELECT * FROM {drops} WHERE table_name IS NULL AND direct_table IS NOT NULL),
last_files AS (
    SELECT *, list_filter(header, lambda own, i: list_position(header, own) = i) AS names
    FROM {parsed_files}
    WHERE header IS NOT NULL
    QUALIFY name = max(name) OVER (PARTITION BY direct_table)
),
named_columns AS (SELECT *, unnest(names) AS column_name FROM last_files),
cells AS (
    SELECT * EXCLUDE (data_rows, body), unnest(IF(len(data_rows) = 0, [NULL], data_rows)) AS fields
    FROM named_columns
)
SELECT direct_table AS table_name, name AS file_name,
       list_position(names, column_name) AS column_no, column_name,
       nullif(fields[list_position(header, column_name)], '') AS field_value,
       count(fields) AS row_count
FROM cells
GROUP BY ALL

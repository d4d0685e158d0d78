WITH files AS {drops}
SELECT direct_table AS table_name, count(*) AS file_count, sum(len(data_rows))::BIGINT AS row_count,
       len(list_distinct(flatten(list(header)))) AS column_count
FROM {parsed_files}
WHERE direct_table IS NOT NULL AND header IS NOT NULL
GROUP BY direct_table

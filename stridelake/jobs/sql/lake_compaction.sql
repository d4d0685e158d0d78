WITH objects AS (FROM lake_objects), files AS {lake_csvs}
SELECT table_name, record_date, count(*) AS row_count,
       count(DISTINCT try_cast(whole[1] AS BIGINT)) AS user_count, count(DISTINCT name) AS source_objects,
       sum(try_cast(IF(table_name = 'sleep', whole[4], whole[3]) AS INT))::BIGINT AS measure_sum
FROM {file_rows}
GROUP BY ALL

-- Needs `files`. Their staged sleep rows, with the file's name and the fields as text.
SELECT name, text,
       try_cast(whole[1] AS BIGINT) AS user_id,
       record_date AS sleep_date,
       try_cast(whole[3] AS INT) AS total_sleep_records,
       try_cast(whole[4] AS INT) AS total_minutes_asleep,
       try_cast(whole[5] AS INT) AS total_time_in_bed
FROM {file_rows}
WHERE table_name = 'sleep'

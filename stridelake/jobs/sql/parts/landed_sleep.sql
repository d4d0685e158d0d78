-- Staged sleep rows, with when they landed and their date as it was written.
SELECT id AS user_id,
       CASE WHEN regexp_full_match(
                     sleepday, '(?i) *\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [ap]m *')
             AND sleepday NOT LIKE '%/0000%'
            THEN try_strptime(split_part(trim(sleepday, ' '), ' ', 1), '%m/%d/%Y')::DATE
       END AS sleep_date,
       totalsleeprecords AS total_sleep_records,
       totalminutesasleep AS total_minutes_asleep,
       totaltimeinbed AS total_time_in_bed,
       landed_at,
       sleepday AS raw_date
FROM raw_sleep

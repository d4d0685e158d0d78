WITH pairs AS (
    SELECT file_name, table_name, j.body AS new_body, o.body AS old_body
    FROM {judged_drops} j JOIN lake_objects o USING (object_key)
), files AS (
    SELECT [file_name, 'old'] AS name, table_name, old_body AS body FROM pairs
    UNION ALL SELECT [file_name, 'new'], table_name, new_body FROM pairs
), staged AS (
    SELECT name, user_id, activity_date AS record_date,
           [total_steps::DECIMAL(12, 2), total_distance, very_active_minutes, fairly_active_minutes,
            lightly_active_minutes, sedentary_minutes, calories]::VARCHAR AS measures
    FROM {file_activity}
    UNION ALL
    SELECT name, user_id, sleep_date,
           [total_sleep_records, total_minutes_asleep, total_time_in_bed]::VARCHAR
    FROM {file_sleep}
)
SELECT name[1] AS file_name, user_id, record_date,
       count(*) FILTER (name[2] = 'old') AS old_rows, count(*) FILTER (name[2] = 'new') AS new_rows,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'revised' END AS change
FROM staged
GROUP BY name[1], user_id, record_date
HAVING list(measures ORDER BY measures) FILTER (name[2] = 'old')
       IS DISTINCT FROM list(measures ORDER BY measures) FILTER (name[2] = 'new')

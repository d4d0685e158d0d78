-- Needs `activity` and `sleep`.
SELECT a.*, total_sleep_records, total_minutes_asleep, total_time_in_bed,
       a.user_id::VARCHAR || '-' || activity_date::VARCHAR AS user_day_id
FROM (
    SELECT user_id, activity_date,
           sum(total_steps)::BIGINT AS total_steps,
           sum(total_distance)::DECIMAL(20, 2) AS total_distance,
           sum(very_active_minutes)::BIGINT AS very_active_minutes,
           sum(fairly_active_minutes)::BIGINT AS fairly_active_minutes,
           sum(lightly_active_minutes)::BIGINT AS lightly_active_minutes,
           sum(sedentary_minutes)::BIGINT AS sedentary_minutes,
           sum(calories)::BIGINT AS calories
    FROM activity
    GROUP BY ALL
) a
LEFT JOIN (
    SELECT user_id, sleep_date,
           sum(total_sleep_records)::BIGINT AS total_sleep_records,
           sum(total_minutes_asleep)::BIGINT AS total_minutes_asleep,
           sum(total_time_in_bed)::BIGINT AS total_time_in_bed
    FROM sleep
    GROUP BY ALL
) s ON a.user_id = s.user_id AND activity_date = sleep_date

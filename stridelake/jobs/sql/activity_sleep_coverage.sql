WITH days AS (
    SELECT user_id, day, moved, slept,
           day - lag(day) OVER (PARTITION BY user_id ORDER BY day) - 1 AS silence
    FROM (SELECT DISTINCT user_id, activity_date AS day, true AS moved FROM {stg_daily_activity})
    FULL JOIN (SELECT DISTINCT user_id, sleep_date AS day, true AS slept FROM {stg_sleep})
        USING (user_id, day)
    WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT user_id, min(day) AS first_date, max(day) AS last_date,
       (count(*) FILTER (moved AND slept))::INT AS days_both,
       (count(*) FILTER (slept IS NULL))::INT AS days_activity_only,
       (count(*) FILTER (moved IS NULL))::INT AS days_sleep_only,
       (max(day) - min(day) + 1 - count(*))::INT AS days_silent,
       coalesce(max(silence), 0)::INT AS longest_silence
FROM days
GROUP BY user_id

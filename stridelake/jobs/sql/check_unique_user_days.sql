SELECT user_day_id, count(*) AS n_records,
       count(DISTINCT (total_steps, total_distance, very_active_minutes, fairly_active_minutes,
                       lightly_active_minutes, sedentary_minutes, calories)) AS n_versions
FROM {user_daily_activity}
WHERE user_day_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

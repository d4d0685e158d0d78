SELECT * EXCLUDE (raw_date), count(*) OVER (PARTITION BY user_id, activity_date) AS versions
FROM {landed_activity}
WHERE user_id IS NOT NULL AND activity_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, activity_date
    ORDER BY landed_at DESC, total_steps DESC NULLS LAST, total_distance DESC NULLS LAST,
             very_active_minutes DESC NULLS LAST, fairly_active_minutes DESC NULLS LAST,
             lightly_active_minutes DESC NULLS LAST, sedentary_minutes DESC NULLS LAST,
             calories DESC NULLS LAST)

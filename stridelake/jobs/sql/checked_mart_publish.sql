WITH activity AS (
    SELECT user_id, activity_date, total_steps
    FROM {landed_activity}
    WHERE user_id IS NOT NULL AND activity_date IS NOT NULL
      AND coalesce(total_steps BETWEEN 0 AND 100000, true)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, activity_date ORDER BY landed_at DESC, total_steps DESC NULLS LAST)
)
SELECT user_day_id, user_id, activity_date, total_steps, baseline_steps, baseline_active_days,
       steps_pct_of_baseline
FROM {deviation}
WHERE baseline_steps IS NOT NULL

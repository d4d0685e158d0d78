WITH days AS (
    SELECT user_id, activity_date, total_steps,
           coalesce(list(total_steps) FILTER (total_steps > 0) OVER (
               PARTITION BY user_id ORDER BY activity_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), [])[-14:] AS recent
    FROM {daily_user_summary} WHERE user_day_id IS NOT NULL
)
SELECT user_id, activity_date, total_steps, len(recent)::INT AS baseline_days,
       list_median(recent::DOUBLE[]) AS rolling_baseline_steps,
       total_steps / rolling_baseline_steps AS steps_pct_of_baseline
FROM days

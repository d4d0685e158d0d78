WITH low_days AS (
    SELECT user_id, activity_date, total_steps / baseline_steps AS ratio,
           activity_date - row_number() OVER (PARTITION BY user_id ORDER BY activity_date)::INT AS run
    FROM {daily_user_summary} JOIN {user_baseline_activity} USING (user_id)
    WHERE activity_date IS NOT NULL AND baseline_active_days >= 10
      AND total_steps / baseline_steps < 0.8::DOUBLE
)
SELECT user_id, min(activity_date) AS start_date, max(activity_date) AS end_date,
       count(*)::INT AS streak_days, avg(ratio) AS mean_pct
FROM low_days
GROUP BY user_id, run
HAVING count(*) >= 3

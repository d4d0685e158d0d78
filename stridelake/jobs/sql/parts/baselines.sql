-- Needs `activity`.
SELECT user_id,
       min(activity_date) AS baseline_start_date,
       max(activity_date) AS baseline_end_date,
       count(*) AS baseline_active_days,
       median(total_steps::DOUBLE) AS baseline_steps
FROM {window_rows}
GROUP BY user_id

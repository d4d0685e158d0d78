-- Needs `activity`. The rows that a cohort trend can use.
SELECT user_id, activity_date, steps_pct_of_baseline AS ratio, baseline_active_days, baseline_end_date
FROM {deviation}
WHERE activity_date IS NOT NULL AND steps_pct_of_baseline IS NOT NULL

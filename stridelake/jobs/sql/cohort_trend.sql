WITH activity AS {stg_daily_activity},
     cohort AS (SELECT activity_date, user_id, ratio FROM {ratios} WHERE baseline_active_days >= 10)
SELECT * FROM {trend} ORDER BY activity_date

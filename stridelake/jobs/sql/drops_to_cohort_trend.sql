WITH files AS {drops}, activity AS {file_activity},
     cohort AS (SELECT activity_date, user_id, ratio FROM {ratios} WHERE baseline_active_days >= 10)
SELECT * FROM {trend}

WITH activity AS {stg_daily_activity}, cohort AS (
    SELECT ceil((activity_date - baseline_end_date) / 7)::INT AS weeks_after, user_id, ratio
    FROM {ratios} WHERE baseline_active_days >= 10 AND activity_date > baseline_end_date
)
SELECT * FROM {trend}

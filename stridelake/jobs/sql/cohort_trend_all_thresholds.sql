WITH activity AS {stg_daily_activity}, cohort AS (
    SELECT unnest(range(1, baseline_active_days + 1))::INT AS min_baseline_days,
           activity_date, user_id, ratio
    FROM {ratios}
)
SELECT * FROM {trend}

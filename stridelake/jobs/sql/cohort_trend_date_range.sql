WITH activity AS {stg_daily_activity}, cohort AS (
    SELECT activity_date, user_id, ratio FROM {ratios}
    WHERE baseline_active_days >= 14 AND activity_date BETWEEN '2025-03-01' AND '2025-03-31'
)
SELECT * EXCLUDE (pct_users_below_0_8), 100 * pct_users_below_0_8 AS percent_below_0_8 FROM {trend}

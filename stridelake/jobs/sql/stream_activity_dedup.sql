SELECT DISTINCT * FROM {stg_daily_activity}

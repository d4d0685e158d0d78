WITH activity AS {stg_daily_activity}, sleep AS {stg_sleep}
SELECT * FROM {summary}

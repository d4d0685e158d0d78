SELECT min(activity_date) AS min_date, max(activity_date) AS max_date FROM {stg_daily_activity}

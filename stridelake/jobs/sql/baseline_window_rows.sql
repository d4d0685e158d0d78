WITH activity AS {stg_daily_activity}
SELECT * FROM {window_rows}

WITH staged AS (
    SELECT 'stg_daily_activity' AS model, 'activity_date' AS date_column, user_id,
           activity_date AS record_date, raw_date, landed_at
    FROM {landed_activity}
    UNION ALL
    SELECT 'stg_sleep', 'sleep_date', user_id, sleep_date, raw_date, landed_at FROM {landed_sleep}
)
SELECT model, 'user_id' AS column_name, user_id, raw_date, landed_at, 'missing' AS cause
FROM staged WHERE user_id IS NULL
UNION ALL
SELECT model, date_column, user_id, raw_date, landed_at, IF(raw_date IS NULL, 'missing', 'unreadable')
FROM staged WHERE record_date IS NULL

-- The date and the UTC landing day of every row of both datasets.
SELECT 'daily_activity' AS table_name, activity_date AS record_date,
       timezone('UTC', landed_at)::DATE AS load_date
FROM {landed_activity}
UNION ALL
SELECT 'sleep', sleep_date, timezone('UTC', landed_at)::DATE FROM {landed_sleep}

SELECT 'user_daily_activity' AS model, 'total_steps' AS column_name, user_id, activity_date,
       total_steps::DOUBLE AS bad_value, IF(total_steps < 0, 'below', 'above') AS side
FROM {user_daily_activity}
WHERE total_steps NOT BETWEEN 0 AND 100000
UNION ALL
SELECT 'mart_daily_health_metrics', 'sleep_efficiency_ratio', user_id, activity_date,
       sleep_efficiency_ratio, IF(sleep_efficiency_ratio < 0, 'below', 'above')
FROM {mart_daily_health_metrics}
WHERE sleep_efficiency_ratio NOT BETWEEN 0 AND 1

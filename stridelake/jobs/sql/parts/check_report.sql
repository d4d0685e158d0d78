-- Needs `activity` and `sleep`. Every tested value becomes a row, then each check is counted.
WITH keyed AS {keyed}, summary AS {summary}, baselines AS {baselines},
     deviation AS {deviation}, health AS {health}, volume AS {volume},
user_days AS (
    SELECT 'user_daily_activity' AS model, user_id, activity_date, user_day_id FROM keyed
    UNION ALL SELECT 'daily_user_summary', user_id, activity_date, user_day_id FROM summary
    UNION ALL SELECT 'user_activity_deviation', user_id, activity_date, user_day_id FROM deviation
    UNION ALL SELECT 'mart_daily_health_metrics', user_id, activity_date, user_day_id FROM health
),
tested (model, column_name, check_name, bad) AS (
    SELECT 'stg_daily_activity', 'user_id', 'not_null', user_id IS NULL FROM activity
    UNION ALL SELECT 'stg_daily_activity', 'activity_date', 'not_null', activity_date IS NULL FROM activity
    UNION ALL SELECT 'stg_sleep', 'user_id', 'not_null', user_id IS NULL FROM sleep
    UNION ALL SELECT 'stg_sleep', 'sleep_date', 'not_null', sleep_date IS NULL FROM sleep
    UNION ALL SELECT model, 'user_id', 'not_null', user_id IS NULL FROM user_days
    UNION ALL SELECT model, 'activity_date', 'not_null', activity_date IS NULL FROM user_days
    UNION ALL SELECT model, 'user_day_id', 'not_null', user_day_id IS NULL FROM user_days
    UNION ALL SELECT model, 'user_day_id', 'unique',
        user_day_id IS NOT NULL AND row_number() OVER (PARTITION BY model, user_day_id) = 2 FROM user_days
    UNION ALL SELECT 'user_daily_activity', 'total_steps', 'accepted_range',
        total_steps NOT BETWEEN 0 AND 100000 FROM keyed
    UNION ALL SELECT 'user_baseline_activity', unnest(names), 'not_null', unnest(missing) FROM (
        SELECT ['user_id', 'baseline_start_date', 'baseline_end_date', 'baseline_steps'] AS names,
               [user_id IS NULL, baseline_start_date IS NULL, baseline_end_date IS NULL,
                baseline_steps IS NULL] AS missing
        FROM baselines)
    UNION ALL SELECT 'user_baseline_activity', 'baseline_steps', 'accepted_range',
        baseline_steps < 1 FROM baselines
    UNION ALL SELECT 'user_activity_deviation', 'total_steps', 'accepted_range',
        total_steps NOT BETWEEN 0 AND 100000 FROM deviation
    UNION ALL SELECT 'user_activity_deviation', 'baseline_steps', 'not_null',
        baseline_steps IS NULL FROM deviation
    UNION ALL SELECT 'user_activity_deviation', 'baseline_steps', 'accepted_range',
        baseline_steps < 1 FROM deviation
    UNION ALL SELECT 'user_activity_deviation', 'steps_pct_of_baseline', 'not_null',
        steps_pct_of_baseline IS NULL FROM deviation WHERE total_steps IS NOT NULL AND baseline_steps > 0
    UNION ALL SELECT 'mart_daily_health_metrics', 'sleep_efficiency_ratio', 'accepted_range',
        sleep_efficiency_ratio NOT BETWEEN 0 AND 1 FROM health
    UNION ALL SELECT 'mart_data_volume_anomaly', 'metric_date', 'not_null', metric_date IS NULL FROM volume
    UNION ALL SELECT 'mart_data_volume_anomaly', 'metric_date', 'unique',
        metric_date IS NOT NULL AND row_number() OVER (PARTITION BY metric_date) = 2 FROM volume
    UNION ALL SELECT 'mart_data_volume_anomaly', 'row_count', 'not_null', row_count IS NULL FROM volume
    UNION ALL SELECT 'mart_data_volume_anomaly', 'row_count_anomaly_flag', 'accepted_values',
        row_count_anomaly_flag NOT IN (true, false) FROM volume
)
SELECT model, column_name, check_name, count(*) AS rows_tested,
       count(*) FILTER (bad) AS failures, count(*) FILTER (bad) = 0 AS passed
FROM tested
GROUP BY ALL

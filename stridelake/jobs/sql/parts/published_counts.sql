-- Needs `activity` and `sleep`.
SELECT 'daily_activity' AS table_name, count(*) AS row_count, sum(total_steps)::BIGINT AS step_sum
FROM activity
UNION ALL SELECT 'sleep', count(*), NULL FROM sleep
UNION ALL SELECT 'user_daily_activity', count(*), sum(total_steps)::BIGINT FROM {keyed}
UNION ALL SELECT 'daily_user_summary', count(*), sum(total_steps)::BIGINT FROM {summary}
UNION ALL SELECT 'user_baseline_activity', count(*), NULL FROM {baselines}
UNION ALL SELECT 'user_activity_deviation', count(*), sum(total_steps)::BIGINT FROM {deviation}
UNION ALL SELECT 'mart_daily_health_metrics', count(*), sum(total_steps)::BIGINT FROM {health}
UNION ALL SELECT 'mart_data_volume_anomaly', count(*), NULL FROM {volume}

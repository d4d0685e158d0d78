WITH activity AS {stg_daily_activity}, sleep AS {stg_sleep}
SELECT 'stg_daily_activity' AS model, 'view' AS stored_as, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, sum(total_steps)::BIGINT AS step_sum
FROM activity
UNION ALL SELECT 'stg_sleep', 'view', count(*), count(DISTINCT user_id), NULL FROM sleep
UNION ALL SELECT 'user_daily_activity', 'table', count(*), count(DISTINCT user_id),
                 sum(total_steps)::BIGINT FROM {keyed}
UNION ALL SELECT 'daily_user_summary', 'table', count(*), count(DISTINCT user_id),
                 sum(total_steps)::BIGINT FROM {summary}
UNION ALL SELECT 'user_baseline_activity', 'table', count(*), count(DISTINCT user_id), NULL
          FROM {baselines}
UNION ALL SELECT 'user_activity_deviation', 'table', count(*), count(DISTINCT user_id),
                 sum(total_steps)::BIGINT FROM {deviation}
UNION ALL SELECT 'mart_daily_health_metrics', 'table', count(*), count(DISTINCT user_id),
                 sum(total_steps)::BIGINT FROM {health}
UNION ALL SELECT 'mart_data_volume_anomaly', 'table', count(*), NULL, NULL FROM {volume}

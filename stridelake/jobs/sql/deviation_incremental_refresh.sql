WITH activity AS {landed_activity}
SELECT * EXCLUDE (landed_at, raw_date),
       CASE WHEN landed_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 'inserted'
            WHEN user_id IN (SELECT user_id FROM {baseline_incremental_refresh}) THEN 'updated'
            ELSE 'kept'
       END AS change
FROM {deviation}

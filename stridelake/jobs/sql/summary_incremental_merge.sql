WITH days AS (
    SELECT user_id, activity_date, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM {landed_activity} GROUP BY ALL
), nights AS (
    SELECT user_id, sleep_date, max(landed_at) AS last_landed FROM {landed_sleep} GROUP BY ALL
)
SELECT s.*,
       CASE WHEN d.first_landed >= TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 'inserted'
            WHEN greatest(d.last_landed, n.last_landed) >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
            THEN 'updated'
            ELSE 'kept'
       END AS change
FROM {daily_user_summary} s
JOIN days d ON d.user_id IS NOT DISTINCT FROM s.user_id
           AND d.activity_date IS NOT DISTINCT FROM s.activity_date
LEFT JOIN nights n ON n.user_id = s.user_id AND n.sleep_date = s.activity_date

WITH earlier AS (
    WITH activity AS (
        SELECT * FROM {landed_activity} WHERE landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    )
    SELECT * FROM {baselines}
)
SELECT revised.*, earlier.baseline_steps AS old_baseline_steps,
       IF(earlier.user_id IS NULL, 'inserted', 'updated') AS change
FROM (SELECT * FROM {user_baseline_activity} EXCEPT SELECT * FROM earlier) revised
LEFT JOIN earlier ON earlier.user_id = revised.user_id
WHERE revised.user_id IS NOT NULL

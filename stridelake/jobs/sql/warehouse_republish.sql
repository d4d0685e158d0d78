SELECT 1 AS publication, *, row_count AS stored_rows
FROM (
    WITH activity AS (
        SELECT * FROM {landed_activity} WHERE landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    ), sleep AS (
        SELECT * FROM {landed_sleep} WHERE landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    )
    SELECT * FROM {published_counts}
)
UNION ALL
SELECT 2, *, row_count
FROM (WITH activity AS {stg_daily_activity}, sleep AS {stg_sleep} SELECT * FROM {published_counts})

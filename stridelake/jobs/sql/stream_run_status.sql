SELECT run_id, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
       CASE WHEN bool_or(l.status = 'failure') THEN 'failure'
            WHEN bool_or(l.status = 'success' AND step = 'pipeline') THEN 'success'
            ELSE 'running'
       END AS status,
       min(step) FILTER (l.status = 'failure') AS failed_step,
       (sum(duration_ms) FILTER (place = 1))::BIGINT AS total_duration_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY duration_ms DESC NULLS LAST) AS place
    FROM {step_lines}
) l
GROUP BY run_id

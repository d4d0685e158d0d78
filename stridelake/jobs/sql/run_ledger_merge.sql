WITH lines AS {step_lines}, starts AS (
    SELECT run_id, min(logged_at) AS first_seen FROM lines GROUP BY run_id
), ends AS (
    SELECT run_id, logged_at AS ended_at, status AS end_status FROM lines
    WHERE status = 'failure' OR (step = 'pipeline' AND status = 'success')
    QUALIFY 1 = row_number() OVER (PARTITION BY run_id ORDER BY logged_at, log_id)
), compared AS (
    SELECT *, CASE WHEN status IS NULL THEN 'inserted'
                   WHEN status = 'running' AND end_status IS NOT NULL THEN 'closed'
                   ELSE 'kept'
              END AS change
    FROM run_ledger FULL JOIN starts USING (run_id) LEFT JOIN ends USING (run_id)
)
SELECT run_id, coalesce(started_at, first_seen) AS started_at,
       IF(change = 'kept', finished_at, ended_at) AS finished_at,
       IF(change = 'kept', status, coalesce(end_status, 'running')) AS status, error_summary, change
FROM compared

WITH runs AS (
    SELECT run_id, started_at, status, row_number() OVER in_order AS place,
           lag(status) OVER in_order AS previous_status
    FROM run_ledger WHERE status IN ('success', 'failure')
    WINDOW in_order AS (ORDER BY started_at, run_id)
)
SELECT f.run_id AS first_run_id, f.started_at AS first_started_at,
       coalesce(s.place, (SELECT count(*) + 1 FROM runs)) - f.place AS failed_runs,
       s.run_id AS recovery_run_id, s.started_at AS recovered_at
FROM (FROM runs WHERE status = 'failure' AND previous_status IS DISTINCT FROM 'failure') f
ASOF LEFT JOIN (FROM runs WHERE status = 'success') s ON f.place < s.place

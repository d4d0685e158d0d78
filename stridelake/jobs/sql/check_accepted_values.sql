SELECT 'any_run' AS rule_name, status AS bad_value, count(*) AS n_records
FROM run_ledger WHERE status NOT IN ('running', 'success', 'failure') GROUP BY ALL
UNION ALL
SELECT 'finished_run', status, count(*)
FROM run_ledger WHERE finished_at IS NOT NULL AND status NOT IN ('success', 'failure') GROUP BY ALL

SELECT timezone('UTC', logged_at)::DATE AS log_date, step, count(*) AS finished,
       count(*) FILTER (status = 'failure') AS failures,
       quantile_cont(duration_ms::DOUBLE, 0.5) AS median_ms,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_ms, max(duration_ms) AS max_ms
FROM (
    SELECT * FROM {step_lines}
    WHERE status IN ('success', 'failure') AND duration_ms IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at, log_id)
)
GROUP BY ALL

-- Every step line of the log, repeats included.
SELECT log_id, logged_at, line ->> 'run_id' AS run_id, line ->> 'step' AS step,
       line ->> 'status' AS status,
       IF(json_type(line, 'duration_ms') IN ('BIGINT', 'UBIGINT'),
          try_cast(line ->> 'duration_ms' AS BIGINT), NULL) AS duration_ms
FROM (SELECT *, IF(json_valid(message), message, NULL) AS line FROM step_log)
WHERE json_type(line, 'run_id') = 'VARCHAR'
  AND json_type(line, 'step') = 'VARCHAR'
  AND json_type(line, 'status') = 'VARCHAR'

-- Needs `activity`.
SELECT metric_date, row_count,
       avg(row_count) OVER earlier AS trailing_avg_row_count,
       coalesce(10 * abs(row_count * count(*) OVER earlier - sum(row_count) OVER earlier)
                > 3 * sum(row_count) OVER earlier, false) AS row_count_anomaly_flag
FROM (SELECT activity_date AS metric_date, count(*) AS row_count FROM activity GROUP BY ALL)
WINDOW earlier AS (ORDER BY metric_date NULLS LAST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)

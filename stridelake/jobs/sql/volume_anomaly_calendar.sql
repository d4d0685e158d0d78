WITH counts AS (
    SELECT table_name, record_date, count(*) AS n FROM {records}
    WHERE record_date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT DISTINCT table_name, record_date + unnest(range(8))::INT AS metric_date,
           max(record_date) OVER (PARTITION BY table_name) AS last_date
    FROM counts
), compared AS (
    SELECT d.table_name, metric_date,
           coalesce(max(n) FILTER (record_date = metric_date), 0) AS row_count,
           sum(n) FILTER (record_date < metric_date) AS total,
           count(*) FILTER (record_date < metric_date) AS filled_days
    FROM days d
    JOIN counts c ON c.table_name = d.table_name AND record_date BETWEEN metric_date - 7 AND metric_date
    WHERE metric_date <= last_date
    GROUP BY ALL
)
SELECT table_name, metric_date, row_count, total / filled_days AS trailing_avg_row_count,
       coalesce(10 * abs(row_count * filled_days - total) > 3 * total, false) AS row_count_anomaly_flag
FROM compared

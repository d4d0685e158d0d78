SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY lag_days)
          / sum(row_count) OVER (PARTITION BY table_name) AS cumulative_share
FROM (
    SELECT table_name, (load_date - record_date)::INT AS lag_days, count(*) AS row_count
    FROM {records} WHERE record_date IS NOT NULL GROUP BY ALL
)

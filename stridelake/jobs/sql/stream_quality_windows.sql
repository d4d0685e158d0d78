SELECT timezone('UTC', date_trunc('hour', timezone('UTC', landed_at))) AS window_start,
       count(*) AS row_count,
       count(*) FILTER (user_id IS NULL) AS null_users,
       count(*) FILTER (activity_date IS NULL) AS null_dates,
       count(*) FILTER (total_steps NOT BETWEEN 0 AND 100000) AS steps_out_of_range,
       count(*) FILTER (user_id IS NULL OR activity_date IS NULL
                        OR total_steps NOT BETWEEN 0 AND 100000) AS bad_rows
FROM {landed_activity}
GROUP BY ALL

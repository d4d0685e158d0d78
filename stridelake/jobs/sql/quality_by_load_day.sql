SELECT timezone('UTC', landed_at)::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL) AS null_users,
       count(*) FILTER (activity_date IS NULL) AS null_dates,
       count(*) FILTER (total_steps NOT BETWEEN 0 AND 100000) AS steps_out_of_range,
       count(*) FILTER (user_id IS NOT NULL AND activity_date IS NOT NULL AND delivery > 1)
           AS repeated_user_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, activity_date ORDER BY landed_at) AS delivery
    FROM {landed_activity}
)
GROUP BY ALL

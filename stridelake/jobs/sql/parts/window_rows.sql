-- Needs `activity`.
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY activity_date NULLS LAST, total_steps)::INT
           AS active_day_rank,
       activity_date,
       total_steps
FROM activity
WHERE total_steps > 0
QUALIFY active_day_rank <= 14

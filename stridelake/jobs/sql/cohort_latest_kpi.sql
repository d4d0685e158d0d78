WITH activity AS {stg_daily_activity}, latest AS (
    SELECT activity_date, count(DISTINCT user_id) AS active_users, count(*) AS n,
           1000 * count(*) FILTER (ratio < 0.8::DOUBLE) AS low
    FROM {ratios} WHERE baseline_active_days >= 10
    GROUP BY ALL ORDER BY activity_date DESC LIMIT 1
)
SELECT activity_date, active_users,
       ((low // n + CASE WHEN 2 * (low % n) > n THEN 1 WHEN 2 * (low % n) = n THEN low // n % 2 ELSE 0 END)
        * 0.1)::DECIMAL(4, 1) AS percent_below_0_8
FROM latest

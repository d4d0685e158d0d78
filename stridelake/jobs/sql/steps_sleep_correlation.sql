SELECT user_id, count(*)::INT AS paired_days, avg(total_steps) AS mean_steps,
       avg(efficiency) AS mean_efficiency,
       IF(count(*) >= 3 AND count(DISTINCT total_steps) > 1 AND count(DISTINCT efficiency) > 1,
          corr(total_steps, efficiency), NULL) AS correlation
FROM (
    SELECT *, total_minutes_asleep / total_time_in_bed AS efficiency
    FROM {daily_user_summary} WHERE total_time_in_bed > 0
)
WHERE total_steps IS NOT NULL AND efficiency IS NOT NULL
GROUP BY user_id

SELECT activity_date, count(*) AS user_days, count(*) FILTER (versions > 1) AS resent_user_days,
       sum(summary.total_steps)::BIGINT AS summed_steps,
       sum(latest.total_steps)::BIGINT AS latest_steps,
       summed_steps / nullif(latest_steps, 0) AS inflation
FROM {activity_upsert_latest} latest
JOIN {daily_user_summary} summary USING (user_id, activity_date)
GROUP BY activity_date

SELECT user_id, date_trunc('week', activity_date)::DATE AS week_start,
       count(*)::INT AS days_reported, (count(*) FILTER (total_steps > 0))::INT AS active_days,
       sum(total_steps)::BIGINT AS total_steps, sum(total_distance)::DECIMAL(20, 2) AS total_distance,
       sum(calories)::BIGINT AS calories, (count(*) FILTER (is_night))::INT AS nights,
       sum(total_minutes_asleep) FILTER (is_night) / sum(total_time_in_bed) FILTER (is_night)
           AS sleep_efficiency_ratio
FROM (
    SELECT *, total_minutes_asleep IS NOT NULL AND total_time_in_bed > 0 AS is_night
    FROM {daily_user_summary} WHERE user_day_id IS NOT NULL
)
GROUP BY user_id, week_start

-- Needs `activity` and `sleep`. The ratio is rounded in integers, half away from zero.
SELECT * EXCLUDE (user_day_id),
       CASE WHEN total_time_in_bed > 0 THEN
           (sign(total_minutes_asleep)
            * ((20000 * abs(total_minutes_asleep)::HUGEINT + total_time_in_bed)
               // (2 * total_time_in_bed)))::DOUBLE / 10000
       END AS sleep_efficiency_ratio,
       user_day_id
FROM {summary}

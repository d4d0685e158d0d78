SELECT user_id, activity_date, min(total_steps) AS total_steps, baseline_steps,
       min(steps_pct_of_baseline) AS steps_pct_of_baseline
FROM {user_activity_deviation} d
WHERE baseline_active_days >= 10 AND activity_date > baseline_end_date
  AND d.steps_pct_of_baseline < 0.8::DOUBLE
GROUP BY ALL

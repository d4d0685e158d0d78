-- Needs `activity`.
SELECT a.*, baseline_steps, baseline_start_date, baseline_end_date, baseline_active_days,
       total_steps / baseline_steps AS steps_pct_of_baseline,
       total_steps - baseline_steps AS steps_delta_from_baseline,
       coalesce(activity_date BETWEEN baseline_start_date AND baseline_end_date, false)
           AS is_baseline_window
FROM {keyed} a
LEFT JOIN {baselines} b ON a.user_id = b.user_id

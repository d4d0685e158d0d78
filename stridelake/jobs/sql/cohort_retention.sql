WITH visits AS (
    SELECT user_id, date_trunc('week', activity_date)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM {stg_daily_activity}
    WHERE user_id IS NOT NULL AND activity_date IS NOT NULL AND total_steps > 0
), sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM visits JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size

-- Needs `cohort`: user_id, ratio and the columns to group by.
SELECT COLUMNS(* EXCLUDE (user_id, ratio)),
       quantile_cont(ratio, 0.5) AS median_pct,
       quantile_cont(ratio, 0.25) AS p25,
       quantile_cont(ratio, 0.75) AS p75,
       count(DISTINCT user_id) AS active_users,
       avg((ratio < 0.8::DOUBLE)::INT) AS pct_users_below_0_8
FROM cohort
GROUP BY ALL

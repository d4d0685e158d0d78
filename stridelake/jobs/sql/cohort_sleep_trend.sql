SELECT activity_date,
       quantile_cont(sleep_efficiency_ratio, 0.5) AS median_efficiency,
       quantile_cont(sleep_efficiency_ratio, 0.25) AS p25,
       quantile_cont(sleep_efficiency_ratio, 0.75) AS p75,
       count(*) AS nights,
       avg((sleep_efficiency_ratio < 0.85::DOUBLE)::INT) AS share_poor
FROM {mart_daily_health_metrics}
WHERE sleep_efficiency_ratio BETWEEN 0 AND 1
GROUP BY activity_date

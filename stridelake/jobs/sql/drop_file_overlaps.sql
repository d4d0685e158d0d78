WITH files AS {drops},
held AS (
    SELECT name, user_id, activity_date AS record_date FROM {file_activity}
    UNION
    SELECT name, user_id, sleep_date FROM {file_sleep}
),
compared AS (
    SELECT name, table_name, count(*) OVER user_day > 1 AS is_shared,
           row_number() OVER (user_day ORDER BY modified_at, name) = 1 AS is_first
    FROM held JOIN files USING (name)
    WHERE user_id IS NOT NULL AND record_date IS NOT NULL
    WINDOW user_day AS (PARTITION BY table_name, user_id, record_date)
)
SELECT name AS file_name, table_name, count(*) AS user_days,
       count(*) FILTER (is_shared) AS shared_user_days,
       count(*) FILTER (is_first) AS first_user_days,
       NOT bool_or(is_first) AS redundant
FROM compared
GROUP BY ALL

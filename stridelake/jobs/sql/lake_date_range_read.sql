WITH objects AS (FROM lake_objects), files AS (
    SELECT * FROM {lake_csvs}
    WHERE coalesce(try_cast(regexp_extract(name, '^raw/activity/date=(\d{4}-\d\d-\d\d)/', 1) AS DATE)
                   <= '2025-03-31', true)
)
SELECT name AS object_key, * EXCLUDE (name, text)
FROM {file_activity}
WHERE activity_date BETWEEN '2025-03-01' AND '2025-03-31'

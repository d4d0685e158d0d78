-- Needs `objects`. The objects that belong to a dataset.
SELECT *, object_key AS name,
       IF(starts_with(object_key, 'raw/sleep/'), 'sleep', 'daily_activity') AS table_name
FROM objects
WHERE regexp_matches(object_key, '^raw/(activity|sleep)/') AND ends_with(lower(object_key), '.csv')

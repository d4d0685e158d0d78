-- Needs `activity`.
SELECT *, user_id::VARCHAR || '-' || activity_date::VARCHAR AS user_day_id FROM activity

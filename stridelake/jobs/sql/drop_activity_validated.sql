WITH files AS {drops}
SELECT name AS file_name, * EXCLUDE (name, text),
       CASE WHEN user_id IS NULL THEN 'bad_user'
            WHEN activity_date IS NULL THEN 'bad_date'
            WHEN list_count(text[3:]) > list_count([total_steps::DOUBLE, total_distance,
                     very_active_minutes, fairly_active_minutes, lightly_active_minutes,
                     sedentary_minutes, calories]) THEN 'bad_number'
            WHEN total_steps NOT BETWEEN 0 AND 100000 THEN 'out_of_range'
       END AS reject_reason
FROM {file_activity}

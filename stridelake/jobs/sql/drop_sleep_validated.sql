WITH files AS {drops}
SELECT name AS file_name, * EXCLUDE (name, text),
       CASE WHEN user_id IS NULL THEN 'bad_user'
            WHEN sleep_date IS NULL THEN 'bad_date'
            WHEN list_count(text[3:])
                 > list_count([total_sleep_records, total_minutes_asleep, total_time_in_bed])
            THEN 'bad_number'
            WHEN total_time_in_bed > 0
                 AND (total_minutes_asleep < 0 OR total_minutes_asleep > total_time_in_bed)
            THEN 'out_of_range'
       END AS reject_reason
FROM {file_sleep}

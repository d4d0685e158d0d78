-- Staged activity rows, with when they landed and their date as it was written.
SELECT id AS user_id,
       CASE WHEN regexp_full_match(activitydate, ' *\d\d?/\d\d?/\d{4} *')
             AND activitydate NOT LIKE '%/0000%'
            THEN try_strptime(trim(activitydate, ' '), '%m/%d/%Y')::DATE
       END AS activity_date,
       totalsteps AS total_steps,
       try_cast(totaldistance::VARCHAR AS DECIMAL(10, 2)) AS total_distance,
       veryactiveminutes AS very_active_minutes,
       fairlyactiveminutes AS fairly_active_minutes,
       lightlyactiveminutes AS lightly_active_minutes,
       sedentaryminutes AS sedentary_minutes,
       calories,
       landed_at,
       activitydate AS raw_date
FROM raw_activity

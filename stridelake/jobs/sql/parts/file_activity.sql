-- Needs `files`. Their staged activity rows, with the file's name and the fields as text.
SELECT name, text,
       try_cast(whole[1] AS BIGINT) AS user_id,
       record_date AS activity_date,
       try_cast(whole[3] AS INT) AS total_steps,
       IF(regexp_full_match(text[4], ' *[+-]?\d+(\.\d+)? *'),
          try_cast(text[4] AS DECIMAL(10, 2)), NULL) AS total_distance,
       try_cast(whole[5] AS INT) AS very_active_minutes,
       try_cast(whole[6] AS INT) AS fairly_active_minutes,
       try_cast(whole[7] AS INT) AS lightly_active_minutes,
       try_cast(whole[8] AS INT) AS sedentary_minutes,
       try_cast(whole[9] AS INT) AS calories
FROM {file_rows}
WHERE table_name = 'daily_activity'

WITH landed AS (
    SELECT 'stg_daily_activity' AS model, * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(id) AS user_id, count(activitydate) AS activity_date,
               count(totalsteps) AS total_steps, count(totaldistance) AS total_distance,
               count(veryactiveminutes) AS very_active_minutes,
               count(fairlyactiveminutes) AS fairly_active_minutes,
               count(lightlyactiveminutes) AS lightly_active_minutes,
               count(sedentaryminutes) AS sedentary_minutes, count(calories) AS calories
        FROM raw_activity) ON * EXCLUDE (row_count) INTO NAME column_name VALUE given)
    UNION ALL
    SELECT 'stg_sleep', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(id) AS user_id, count(sleepday) AS sleep_date,
               count(totalsleeprecords) AS total_sleep_records,
               count(totalminutesasleep) AS total_minutes_asleep,
               count(totaltimeinbed) AS total_time_in_bed
        FROM raw_sleep) ON * EXCLUDE (row_count) INTO NAME column_name VALUE given)
), staged AS (
    SELECT 'stg_daily_activity' AS model, * FROM (UNPIVOT (
        SELECT count(COLUMNS(*)) FROM {stg_daily_activity}) ON * INTO NAME column_name VALUE readable)
    UNION ALL
    SELECT 'stg_sleep', * FROM (UNPIVOT (
        SELECT count(COLUMNS(*)) FROM {stg_sleep}) ON * INTO NAME column_name VALUE readable)
)
SELECT model, column_name, row_count, row_count - given AS missing, given - readable AS unreadable
FROM landed JOIN staged USING (model, column_name)

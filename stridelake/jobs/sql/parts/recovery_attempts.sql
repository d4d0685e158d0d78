-- A direct run whose build fails, and the run after it. The random run ids are left out.
WITH files AS {drops}
SELECT unnest([1, 2]) AS attempt, unnest(['failure', 'success']) AS run_status,
       unnest([true, false]) AS has_error, unnest([1, 0]) AS exit_code,
       unnest([file_count, 0]) AS files_loaded, unnest([0, file_count]) AS files_skipped,
       (SELECT count(*) FROM {file_activity}) AS activity_rows,
       (SELECT count(*) FROM {file_sleep}) AS sleep_rows,
       unnest([NULL, (SELECT count(DISTINCT (user_id, activity_date)) FROM {file_activity})])
           AS summary_rows
FROM (SELECT count(header) AS file_count FROM {parsed_files} WHERE table_name IS NOT NULL)

WITH files AS {drops}, layouts AS (
    SELECT table_name, header AS names, count(*) AS file_count,
           sum(len(data_rows))::BIGINT AS row_count, min(modified_at) AS first_seen,
           IF(table_name = 'sleep',
              ['Id', 'SleepDay', 'TotalSleepRecords', 'TotalMinutesAsleep', 'TotalTimeInBed'],
              ['Id', 'ActivityDate', 'TotalSteps', 'TotalDistance', 'VeryActiveMinutes',
               'FairlyActiveMinutes', 'LightlyActiveMinutes', 'SedentaryMinutes', 'Calories']) AS expected
    FROM {parsed_files}
    WHERE table_name IS NOT NULL AND header IS NOT NULL
    GROUP BY table_name, header
)
SELECT table_name, array_to_string(names, '|') AS header, file_count, row_count, first_seen,
       coalesce(array_to_string(list_filter(expected, lambda n: n NOT IN names), '|'), '')
           AS missing_columns,
       coalesce(array_to_string(list_filter(names, lambda n: n NOT IN expected), '|'), '')
           AS extra_columns
FROM layouts

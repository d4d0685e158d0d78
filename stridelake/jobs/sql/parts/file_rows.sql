-- Needs `files`. One row per data row: the dataset's fields as `text`, and as far as they can be
-- read, the `record_date` and the `whole` numbers, rounded half to even.
SELECT name, table_name, text,
       CASE WHEN regexp_full_match(text[2], ' *\d\d?/\d\d?/\d{4}' || IF(table_name = 'sleep',
                     ' (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm] *', ' *'))
             AND text[2] NOT LIKE '%/0000%'
            THEN try_strptime(split_part(trim(text[2], ' '), ' ', 1), '%m/%d/%Y')::DATE
       END AS record_date,
       list_transform(
           list_transform(text, lambda field: regexp_extract(
               field, '^ *([+-]?)(\d+)(?:\.(\d+))? *$', ['sign', 'units', 'decimals'])),
           lambda n: IF(n.sign = '-', -1, 1) * (try_cast(n.units AS HUGEINT) + CASE
               WHEN rtrim(n.decimals, '0') > '5' THEN 1
               WHEN rtrim(n.decimals, '0') = '5' THEN try_cast(n.units AS HUGEINT) % 2
               ELSE 0 END)) AS whole
FROM (
    SELECT name, table_name,
           list_transform(
               IF(table_name = 'sleep',
                  ['Id', 'SleepDay', 'TotalSleepRecords', 'TotalMinutesAsleep', 'TotalTimeInBed'],
                  ['Id', 'ActivityDate', 'TotalSteps', 'TotalDistance', 'VeryActiveMinutes',
                   'FairlyActiveMinutes', 'LightlyActiveMinutes', 'SedentaryMinutes', 'Calories']),
               lambda wanted: nullif(fields[list_position(header, wanted)], '')) AS text
    FROM (SELECT name, table_name, header, unnest(data_rows) AS fields FROM {parsed_files})
    WHERE table_name IS NOT NULL
)

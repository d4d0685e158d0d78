WITH objects AS (FROM lake_objects), files AS {lake_csvs}
SELECT name AS object_key, text[1] AS id, text[2] AS sleepday, text[3] AS totalsleeprecords,
       text[4] AS totalminutesasleep, text[5] AS totaltimeinbed
FROM {file_sleep}

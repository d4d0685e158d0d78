WITH objects AS (FROM lake_objects), files AS {lake_csvs}
SELECT name AS object_key, text[1] AS id, text[2] AS activitydate, text[3] AS totalsteps,
       text[4] AS totaldistance, text[5] AS veryactiveminutes, text[6] AS fairlyactiveminutes,
       text[7] AS lightlyactiveminutes, text[8] AS sedentaryminutes, text[9] AS calories
FROM {file_activity}

WITH files AS {drops}, activity AS (SELECT * EXCLUDE (name, text) FROM {file_activity})
SELECT * FROM {deviation}

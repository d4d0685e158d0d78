WITH objects AS {lake_after_upload}
SELECT * FROM (
    WITH files AS {lake_csvs}, activity AS {file_activity}, sleep AS {file_sleep}
    SELECT * FROM {check_report}
)

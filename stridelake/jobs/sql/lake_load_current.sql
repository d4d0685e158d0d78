WITH objects AS (FROM lake_objects), files AS (
    SELECT * FROM {lake_csvs}
    WHERE table_name = 'daily_activity'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY string_split(name, '/')[-1] ORDER BY last_modified DESC, name DESC)
)
SELECT name AS object_key, * EXCLUDE (name, text) FROM {file_activity}

-- A full reload of the lake as it is after the upload.
WITH uploaded AS {lake_after_upload}
FROM (WITH lake_objects AS (FROM uploaded) FROM {lake_load_activity})

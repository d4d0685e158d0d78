SELECT count(*) AS candidates, count(error) AS errors,
       count(*) FILTER (upload_state = 'pending') AS pending_upload,
       count(*) FILTER (reload_pending) AS pending_reload,
       pending_upload > 0 AS has_pending_upload, pending_reload > 0 AS has_pending_reload,
       (errors > 0)::INT AS exit_code
FROM {judged_drops}

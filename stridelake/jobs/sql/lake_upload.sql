SELECT file_name, object_key, byte_size,
       CASE WHEN upload_state = 'error' THEN 'rejected'
            WHEN shadowed THEN 'shadowed'
            WHEN upload_state = 'unchanged' THEN 'skipped'
            WHEN upload_state = 'repair' THEN 'repaired'
            ELSE 'uploaded'
       END AS action
FROM {judged_drops}

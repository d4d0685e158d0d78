SELECT file_name, table_name, checksum, object_key, upload_state, reload_pending FROM {judged_drops}

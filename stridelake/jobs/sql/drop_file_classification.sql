SELECT name AS file_name, is_csv, table_name AS lake_table, direct_table, safe_name FROM {drops}

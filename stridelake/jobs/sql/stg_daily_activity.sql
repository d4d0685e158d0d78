SELECT * EXCLUDE (landed_at, raw_date) FROM {landed_activity}

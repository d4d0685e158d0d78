SELECT * FROM {user_baseline_activity}

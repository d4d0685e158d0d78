SELECT * FROM {daily_user_summary}

SELECT * EXCLUDE (start_date) FROM ${silver_sessions}

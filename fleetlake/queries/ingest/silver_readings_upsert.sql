SELECT * EXCLUDE (event_date) FROM ${silver_readings}

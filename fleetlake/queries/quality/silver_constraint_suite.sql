WITH readings AS (FROM ${silver_readings} WHERE event_date >= ${latest_delivery} - 7),
quarantine AS (FROM ${quarantine_readings} WHERE batch_date >= ${latest_delivery} - 7),
sessions AS (FROM ${silver_sessions} WHERE start_date >= ${latest_delivery} - 7),
users AS (FROM ${current_users}),
devices AS (FROM ${current_devices}),
counts(table_name, column_name, rule, violations) AS (
    SELECT 'readings', 'device_id,ts', 'unique', count(*)
        FROM (SELECT 1 FROM readings GROUP BY device_id, ts HAVING count(*) > 1)
    UNION ALL SELECT 'readings', 'device_id', 'not_null', count(*) - count(device_id) FROM readings
    UNION ALL SELECT 'readings', 'ts', 'not_null', count(*) - count(ts) FROM readings
    UNION ALL SELECT 'readings', 'device_id', 'relationship', count(device_id)
        FROM readings ANTI JOIN devices USING (device_id)
    UNION ALL SELECT 'readings', 'heart_rate', 'range', count(*)
        FROM readings WHERE heart_rate NOT BETWEEN 30 AND 250
    UNION ALL SELECT 'readings', 'spo2', 'range', count(*)
        FROM readings WHERE spo2 NOT BETWEEN 70 AND 100
    UNION ALL SELECT 'readings', 'battery', 'range', count(*)
        FROM readings WHERE battery NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'readings', 'steps', 'range', count(*) FROM readings WHERE steps < 0
    UNION ALL SELECT 'quarantine', 'quarantine_reason', 'not_null', count(*)
        FROM quarantine WHERE quarantine_reason IS NULL
    UNION ALL SELECT 'quarantine', 'batch_date', 'not_null', count(*)
        FROM quarantine WHERE batch_date IS NULL
    UNION ALL SELECT 'quarantine', 'quarantine_reason', 'accepted_values', count(*)
        FROM quarantine WHERE quarantine_reason
            NOT IN ('null_key', 'out_of_window', 'orphan_device', 'out_of_range')
    UNION ALL SELECT 'sessions', 'session_id', 'unique', count(*)
        FROM (SELECT 1 FROM sessions GROUP BY session_id HAVING count(session_id) > 1)
    UNION ALL SELECT 'sessions', 'session_id', 'not_null', count(*)
        FROM sessions WHERE session_id IS NULL
    UNION ALL SELECT 'sessions', 'device_id', 'relationship', count(device_id)
        FROM sessions ANTI JOIN devices USING (device_id)
    UNION ALL SELECT 'sessions', 'kind', 'accepted_values', count(*)
        FROM sessions WHERE kind NOT IN ('sleep', 'day', 'workout')
    UNION ALL SELECT 'sessions', 'duration_min', 'range', count(*)
        FROM sessions WHERE duration_min NOT BETWEEN 0 AND 1440
    UNION ALL SELECT 'users', 'user_id', 'unique', count(*)
        FROM (SELECT 1 FROM users GROUP BY user_id HAVING count(user_id) > 1)
    UNION ALL SELECT 'users', 'user_id', 'not_null', count(*) - count(user_id) FROM users
    UNION ALL SELECT 'users', 'age_band', 'accepted_values', count(*)
        FROM users WHERE age_band NOT IN ('18-24', '25-34', '35-44', '45-54', '55-64', '65+')
    UNION ALL SELECT 'devices', 'device_id', 'unique', count(*)
        FROM (SELECT 1 FROM devices GROUP BY device_id HAVING count(device_id) > 1)
    UNION ALL SELECT 'devices', 'device_id', 'not_null', count(*) - count(device_id) FROM devices
    UNION ALL SELECT 'devices', 'user_id', 'not_null', count(*) - count(user_id) FROM devices
    UNION ALL SELECT 'devices', 'user_id', 'relationship', count(user_id)
        FROM devices ANTI JOIN users USING (user_id)
)
SELECT *, violations = 0 AS passed FROM counts

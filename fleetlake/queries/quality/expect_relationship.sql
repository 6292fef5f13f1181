SELECT 'bronze_readings' AS child_table, dt, device_id AS missing_id, count(*) AS row_count
FROM bronze_readings ANTI JOIN bronze_devices USING (device_id, dt)
WHERE device_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'bronze_sessions', dt, device_id, count(*)
FROM bronze_sessions ANTI JOIN bronze_devices USING (device_id, dt)
WHERE device_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'bronze_devices', dt, user_id, count(*)
FROM bronze_devices ANTI JOIN bronze_users USING (user_id, dt)
WHERE user_id IS NOT NULL
GROUP BY ALL

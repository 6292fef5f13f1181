SELECT 'device_id' AS column_name, * EXCLUDE (skin_temp)
FROM bronze_readings WHERE device_id IS NULL
UNION ALL
SELECT 'ts', * EXCLUDE (skin_temp) FROM bronze_readings WHERE ts IS NULL

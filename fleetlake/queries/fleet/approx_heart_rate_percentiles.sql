SELECT age_band, hour(ts AT TIME ZONE 'UTC')::INT AS hour_of_day, count(*) AS readings,
       list_sort(list(heart_rate))[(5 * count(*) + 99) // 100] AS p05,
       list_sort(list(heart_rate))[(50 * count(*) + 99) // 100] AS p50,
       list_sort(list(heart_rate))[(95 * count(*) + 99) // 100] AS p95
FROM ${silver_readings}
JOIN ${current_devices} USING (device_id)
JOIN ${current_users} USING (user_id)
GROUP BY age_band, hour_of_day

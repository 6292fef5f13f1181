SELECT device_id, event_date AS metric_date, count(DISTINCT ts) AS readings_count,
       min(heart_rate) AS hr_min, max(heart_rate) AS hr_max, min(battery) AS battery_min,
       max(ts) AS last_reading_at
FROM ${valid_readings}
GROUP BY ALL

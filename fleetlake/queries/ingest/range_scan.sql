SELECT device_id, ts, heart_rate, steps, batch_date
FROM ${silver_readings}
WHERE ${latest_delivery} - event_date BETWEEN 7 AND 13

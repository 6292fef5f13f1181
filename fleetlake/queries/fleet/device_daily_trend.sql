SELECT event_date AS metric_date, avg(heart_rate) AS hr_avg
FROM ${silver_readings}
WHERE device_id = 'D00000001' AND event_date >= DATE '2000-01-01'
GROUP BY event_date

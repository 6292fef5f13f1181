SELECT device_id, ts, count(*) AS row_count, count(DISTINCT dt) AS deliveries,
       count(DISTINCT (heart_rate, steps, spo2, battery)) AS versions
FROM bronze_readings
GROUP BY device_id, ts
HAVING count(*) > 1

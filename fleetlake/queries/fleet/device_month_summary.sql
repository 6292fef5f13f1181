SELECT device_id, date_trunc('month', event_date)::DATE AS month_start, avg(heart_rate) AS hr_avg,
       max(heart_rate) AS hr_max, sum(steps)::BIGINT AS steps, count(*) AS readings
FROM ${silver_readings}
GROUP BY ALL

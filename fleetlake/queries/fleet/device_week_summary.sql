WITH aged AS (SELECT *, ${latest_delivery} AS today FROM ${silver_readings})
SELECT device_id, today - ((today - event_date) // 7 * 7 + 6)::INT AS week_start,
       avg(heart_rate) AS hr_avg, sum(steps)::BIGINT AS steps
FROM aged
GROUP BY ALL

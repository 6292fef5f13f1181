SELECT session_id, s.batch_date, kind, count(ts) AS readings, avg(heart_rate) AS hr_avg,
       avg(spo2) AS spo2_avg, sum(steps)::BIGINT AS steps
FROM ${silver_sessions} s
LEFT JOIN ${silver_readings} r ON r.device_id = s.device_id AND started_at <= ts AND ts < ended_at
GROUP BY ALL

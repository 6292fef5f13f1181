WITH readings AS (FROM ${silver_readings}), sessions AS (FROM ${silver_sessions})
SELECT city, metric_date, avg(steps) AS steps_avg, avg(sleep_minutes) AS sleep_avg
FROM ${user_day_activity} JOIN ${current_users} USING (user_id)
GROUP BY ALL

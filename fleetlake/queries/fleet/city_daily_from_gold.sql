SELECT city, metric_date, avg(steps) AS steps_avg, avg(sleep_minutes) AS sleep_avg
FROM ${user_daily_metrics} JOIN ${current_users} USING (user_id)
GROUP BY ALL

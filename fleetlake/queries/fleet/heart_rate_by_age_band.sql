SELECT age_band, count(*) AS user_days, avg(hr_avg) AS hr_avg
FROM ${user_daily_metrics} JOIN ${current_users} USING (user_id)
GROUP BY age_band

SELECT metric_date, count(*) AS user_count, avg(steps) AS steps_avg, avg(sleep_minutes) AS sleep_avg
FROM ${user_daily_metrics}
GROUP BY metric_date

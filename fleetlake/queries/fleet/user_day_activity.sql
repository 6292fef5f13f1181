-- Figures per user and day from tables readings and sessions that the enclosing statement defines.
WITH owned AS (
    SELECT *, sum(steps) OVER (PARTITION BY device_id, event_date) AS walked, (
        SELECT sum(duration_min)
        FROM sessions s
        WHERE kind = 'sleep' AND s.device_id = r.device_id AND start_date = r.event_date
    ) AS slept
    FROM readings r JOIN ${current_devices} USING (device_id)
)
SELECT user_id, event_date AS metric_date, max(walked)::BIGINT AS steps,
       (20 * sum(heart_rate) + count(*)) // (2 * count(*)) / 10 AS hr_avg,
       min(heart_rate) AS hr_min, max(heart_rate) AS hr_max, max(slept)::BIGINT AS sleep_minutes,
       count(DISTINCT device_id) AS devices_reporting
FROM owned
GROUP BY user_id, event_date

-- User metrics from silver as it stood after delivery as_of, with the owners listed on owners_on,
-- for each row of a table runs(as_of, owners_on) that the enclosing statement defines.
WITH stored_readings AS (
    SELECT *
    FROM runs JOIN ${valid_readings} ON batch_date <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, device_id, ts
        ORDER BY batch_date DESC, heart_rate, steps NULLS LAST, spo2, battery
    ) = 1
),
slept AS (
    SELECT as_of, device_id, start_date AS event_date, sum(duration_min) AS minutes
    FROM runs JOIN ${session_versions}
      ON batch_date <= as_of AND (replaced_on IS NULL OR replaced_on > as_of)
    WHERE kind = 'sleep'
    GROUP BY ALL
),
owned AS (
    SELECT r.*, d.user_id, sum(steps) OVER (PARTITION BY as_of, r.device_id, event_date) AS walked
    FROM stored_readings r JOIN bronze_devices d ON d.device_id = r.device_id AND d.dt = owners_on
)
SELECT user_id, event_date AS metric_date, max(walked)::BIGINT AS steps,
       (20 * sum(heart_rate) + count(*)) // (2 * count(*)) / 10 AS hr_avg,
       min(heart_rate) AS hr_min, max(heart_rate) AS hr_max,
       coalesce(max(minutes), 0)::BIGINT AS sleep_minutes,
       count(DISTINCT device_id) AS devices_reporting, as_of
FROM owned LEFT JOIN slept USING (as_of, device_id, event_date)
GROUP BY as_of, user_id, event_date

WITH islands AS (
    SELECT *, metric_date - row_number() OVER (PARTITION BY device_id ORDER BY metric_date)::INT
                  AS island
    FROM ${no_signal_devices}
)
SELECT device_id, min(metric_date) AS first_day, max(metric_date) AS last_day,
       count(*)::INT AS day_count, max(metric_date) = ${latest_delivery} AS ongoing
FROM islands
GROUP BY device_id, island

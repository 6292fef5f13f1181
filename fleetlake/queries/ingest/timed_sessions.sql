SELECT session_id, device_id, kind, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 AS duration_min,
       dt AS batch_date, (started_at AT TIME ZONE 'UTC')::DATE AS start_date
FROM bronze_sessions
WHERE session_id IS NOT NULL

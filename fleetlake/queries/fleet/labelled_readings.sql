SELECT r.device_id, ts, event_date,
       arg_min(kind, list_position(['workout', 'sleep', 'day'], kind)) AS label
FROM ${silver_readings} r
JOIN ${silver_sessions} s ON r.device_id = s.device_id AND started_at <= ts AND ts < ended_at
WHERE kind IN ('workout', 'sleep', 'day')
GROUP BY ALL

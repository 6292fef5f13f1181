SELECT device_id, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS silent_from,
       ts AS resumed_at, (epoch_us(ts) - epoch_us(silent_from)) // 60000000 AS gap_minutes
FROM ${silver_readings}
QUALIFY epoch_us(ts) - epoch_us(silent_from) > 86400000000

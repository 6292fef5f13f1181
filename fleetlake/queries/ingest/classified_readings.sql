SELECT r.device_id, ts, heart_rate::BIGINT AS heart_rate, steps::BIGINT AS steps,
       spo2::BIGINT AS spo2, battery::BIGINT AS battery, skin_temp, r.dt AS batch_date,
       (ts AT TIME ZONE 'UTC')::DATE AS event_date,
       (heart_rate BETWEEN 30 AND 250 AND spo2 BETWEEN 70 AND 100 AND battery BETWEEN 0 AND 100
           AND coalesce(steps, 0) >= 0) IS TRUE AS plausible,
       CASE
           WHEN r.device_id IS NULL OR ts IS NULL THEN 'null_key'
           WHEN r.dt - event_date NOT BETWEEN 0 AND 7 THEN 'out_of_window'
           WHEN NOT EXISTS (
               FROM bronze_devices d WHERE d.device_id = r.device_id AND d.dt = r.dt
           ) THEN 'orphan_device'
           WHEN NOT plausible THEN 'out_of_range'
       END AS quarantine_reason
FROM bronze_readings r

SELECT device_id, ts, heart_rate, steps, spo2, battery, skin_temp, batch_date
FROM ${classified_readings}
SEMI JOIN ${current_devices} USING (device_id)
ANTI JOIN ${valid_readings} USING (device_id, ts)
WHERE quarantine_reason = 'orphan_device' AND plausible
QUALIFY row_number() OVER (
    PARTITION BY device_id, ts
    ORDER BY batch_date DESC, heart_rate, steps NULLS LAST, spo2, battery, skin_temp NULLS LAST
) = 1

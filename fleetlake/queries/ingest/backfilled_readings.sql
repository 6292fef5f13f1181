SELECT *
FROM ${classified_readings}
SEMI JOIN ${current_devices} USING (device_id)
WHERE plausible
  AND event_date BETWEEN (SELECT min(dt) - 7 FROM bronze_readings) AND ${latest_delivery}
QUALIFY row_number() OVER (
    PARTITION BY device_id, ts
    ORDER BY heart_rate, steps NULLS LAST, spo2, battery, skin_temp NULLS LAST
) = 1

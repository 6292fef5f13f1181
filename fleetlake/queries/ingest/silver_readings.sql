SELECT *
FROM ${valid_readings}
QUALIFY row_number() OVER (
    PARTITION BY device_id, ts
    ORDER BY batch_date DESC, heart_rate, steps NULLS LAST, spo2, battery, skin_temp NULLS LAST
) = 1

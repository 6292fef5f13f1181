WITH bounds(column_name, low, high) AS (
    VALUES ('heart_rate', 30, 250), ('spo2', 70, 100), ('battery', 0, 100), ('steps', 0, NULL)
),
measured AS (
    FROM bronze_readings UNPIVOT (value FOR column_name IN (heart_rate, spo2, battery, steps))
)
SELECT device_id, ts, dt, column_name, value::BIGINT AS bad_value,
       if(value < low, 'below', 'above') AS side
FROM measured JOIN bounds USING (column_name)
WHERE value < low OR value > high

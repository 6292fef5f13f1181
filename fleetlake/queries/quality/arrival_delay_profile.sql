WITH delays AS (
    SELECT device_id, (min(dt) - (ts AT TIME ZONE 'UTC')::DATE)::INT AS delay_days
    FROM bronze_readings
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY device_id, ts
)
SELECT delay_days, count(*) AS readings, count(DISTINCT device_id) AS devices,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share,
       delay_days BETWEEN 0 AND 7 AS in_lookback
FROM delays
GROUP BY delay_days

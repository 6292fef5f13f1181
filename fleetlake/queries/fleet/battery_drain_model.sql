WITH readings AS (FROM ${silver_readings}),
drains AS (
    SELECT later.device_id, later.steps, earlier.battery - later.battery AS drain
    FROM readings later JOIN readings earlier
      ON later.device_id = earlier.device_id
     AND epoch_us(later.ts) = epoch_us(earlier.ts) + 300000000
    WHERE later.steps IS NOT NULL AND later.battery <= earlier.battery
)
SELECT model, count(*) AS examples,
       if(min(steps) < max(steps), regr_intercept(drain, steps), NULL) AS idle_drain,
       if(min(steps) < max(steps), regr_slope(drain, steps), NULL) AS drain_per_step
FROM drains JOIN ${current_devices} USING (device_id)
GROUP BY model

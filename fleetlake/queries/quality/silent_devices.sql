WITH heard AS (SELECT DISTINCT device_id, event_date, batch_date AS arrived FROM ${valid_readings})
SELECT dt AS batch_date, device_id, user_id,
       EXISTS (FROM heard h WHERE h.device_id = d.device_id AND event_date = dt) AS filled_later
FROM bronze_devices d
WHERE activated_on <= dt
  AND NOT EXISTS (FROM heard h WHERE h.device_id = d.device_id AND event_date = dt AND arrived = dt)

WITH steps AS (
    SELECT dt AS earlier, lead(dt) OVER (ORDER BY dt) AS later
    FROM (SELECT DISTINCT dt FROM bronze_devices)
    QUALIFY later IS NOT NULL
),
was AS (FROM bronze_devices JOIN steps ON dt = earlier),
now AS (FROM bronze_devices JOIN steps ON dt = later)
SELECT device_id, later AS dt,
       CASE WHEN was.dt IS NULL THEN 'added' WHEN now.dt IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       was.user_id AS old_user_id, now.user_id, was.firmware AS old_firmware, now.firmware
FROM was FULL JOIN now USING (device_id, later)
WHERE was.dt IS NULL OR now.dt IS NULL
   OR (was.user_id, was.model, was.firmware, was.activated_on)
      IS DISTINCT FROM (now.user_id, now.model, now.firmware, now.activated_on)

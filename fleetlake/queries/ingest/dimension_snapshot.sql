SELECT device_id, user_id, model, firmware, activated_on, age_band, city, signup_date
FROM (FROM bronze_devices WHERE dt = (SELECT max(dt) FROM bronze_devices))
FULL JOIN (FROM bronze_users WHERE dt = (SELECT max(dt) FROM bronze_devices)) USING (user_id)

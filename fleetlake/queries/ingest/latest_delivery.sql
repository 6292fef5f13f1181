SELECT max(dt) FROM bronze_readings

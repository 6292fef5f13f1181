SELECT 'readings' AS entity, dt, count(*) AS row_count,
       if(count(skin_temp) > 0, 7, 6) AS column_count
FROM bronze_readings GROUP BY dt
UNION ALL SELECT 'sessions', dt, count(*), 5 FROM bronze_sessions GROUP BY dt
UNION ALL SELECT 'devices', dt, count(*), 5 FROM bronze_devices GROUP BY dt
UNION ALL SELECT 'users', dt, count(*), 4 FROM bronze_users GROUP BY dt

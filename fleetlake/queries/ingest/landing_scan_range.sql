SELECT 'readings' AS entity, count(*) AS row_count, count(DISTINCT dt) AS day_count,
       count(skin_temp) AS with_skin_temp
FROM bronze_readings WHERE ${latest_delivery} - dt BETWEEN 1 AND 30
UNION ALL
SELECT 'sessions', count(*), count(DISTINCT dt), NULL
FROM bronze_sessions WHERE ${latest_delivery} - dt BETWEEN 1 AND 30
UNION ALL
SELECT 'devices', count(*), count(DISTINCT dt), NULL
FROM bronze_devices WHERE dt = ${latest_delivery} - 1
UNION ALL
SELECT 'users', count(*), count(DISTINCT dt), NULL
FROM bronze_users WHERE dt = ${latest_delivery} - 1

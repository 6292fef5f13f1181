SELECT event_date, count(*) AS readings, count(skin_temp) AS with_skin_temp,
       min(skin_temp) AS skin_temp_min, max(skin_temp) AS skin_temp_max
FROM ${silver_readings}
GROUP BY event_date

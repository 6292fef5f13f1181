SELECT model, firmware, count(*) AS device_days, avg(completeness) AS completeness_avg,
       avg(battery_avg) AS battery_avg
FROM ${device_health}
GROUP BY model, firmware

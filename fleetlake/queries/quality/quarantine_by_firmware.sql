SELECT model, firmware, count(*) AS readings,
       count(*) FILTER ((dt - event_date BETWEEN 0 AND 7) IS NOT TRUE) AS bad_time,
       count(*) FILTER (dt - event_date BETWEEN 0 AND 7 AND NOT plausible) AS bad_measure,
       (bad_time + bad_measure) / readings AS reject_rate
FROM ${classified_readings} r JOIN bronze_devices d ON d.device_id = r.device_id AND dt = batch_date
GROUP BY model, firmware

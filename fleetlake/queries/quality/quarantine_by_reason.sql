SELECT batch_date, quarantine_reason, count(*) AS row_count
FROM ${quarantine_readings}
GROUP BY ALL

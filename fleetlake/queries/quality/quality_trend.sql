SELECT check_name, batch_date, severity, rows_failed, failure_rate, status,
       failure_rate > 0.05 AS above_line
FROM ${quality_report}
ORDER BY check_name, batch_date

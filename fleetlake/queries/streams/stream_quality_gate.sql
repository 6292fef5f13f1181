SELECT batch_date, total_rows, null_key_rows AS null_key,
       count(*) FILTER (quarantine_reason = 'out_of_window') AS out_of_window,
       count(*) FILTER (quarantine_reason = 'orphan_device') AS orphan_device,
       count(*) FILTER (quarantine_reason = 'out_of_range') AS out_of_range, duplicate_rows, blocked
FROM ${classified_readings} JOIN ${quality_gate} USING (batch_date)
GROUP BY ALL

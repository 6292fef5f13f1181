WITH loaded AS (
    SELECT batch_date, count(quarantine_reason) AS quarantined_rows,
           count(*) FILTER (quarantine_reason IS NULL) AS valid_rows,
           count(DISTINCT (device_id, ts)) FILTER (quarantine_reason IS NULL) AS silver_rows
    FROM ${classified_readings}
    GROUP BY batch_date
)
SELECT batch_date, total_rows, silver_rows, quarantined_rows,
       valid_rows - silver_rows AS duplicates_removed, duplicate_rows AS raw_duplicates,
       total_rows = silver_rows + quarantined_rows + duplicates_removed AS balanced,
       total_rows = silver_rows + quarantined_rows + raw_duplicates AS raw_balanced
FROM loaded JOIN ${quality_gate} USING (batch_date)

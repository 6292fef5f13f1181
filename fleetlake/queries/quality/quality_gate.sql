WITH counts AS (
    SELECT dt AS batch_date, count(*) AS total_rows,
           count(*) FILTER (device_id IS NULL OR ts IS NULL) AS null_key_rows,
           total_rows - null_key_rows
               - count(DISTINCT (device_id, ts)) FILTER (device_id IS NOT NULL AND ts IS NOT NULL)
               AS duplicate_rows
    FROM bronze_readings
    GROUP BY dt
)
SELECT *, 20 * duplicate_rows > total_rows - null_key_rows AS duplicates_fail,
       20 * null_key_rows > total_rows AS null_keys_fail,
       duplicates_fail OR null_keys_fail AS blocked
FROM counts

SELECT dataset, table_name, partition_date, (captured_on - partition_date)::INT AS age_days,
       total_rows, total_logical_bytes
FROM ${latest_capture}
WHERE dataset IN ('bronze', 'silver', 'gold') AND age_days > 400

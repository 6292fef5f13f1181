WITH candidates AS (
    SELECT request_id, partition_date, coalesce(total_logical_bytes, 0) AS bytes,
           partition_date BETWEEN coalesce(first_day, partition_date)
               AND coalesce(last_day, partition_date) AS in_range
    FROM scan_requests LEFT JOIN ${latest_capture} USING (dataset, table_name)
)
SELECT request_id, count(*) FILTER (in_range) AS days_scanned,
       sum(if(in_range OR partition_date IS NULL, bytes, 0))::BIGINT AS scan_bytes,
       sum(bytes)::BIGINT AS full_bytes,
       (full_bytes - scan_bytes) / nullif(full_bytes, 0) AS saving,
       scan_bytes > 1000000000 AS over_cap
FROM candidates
GROUP BY request_id

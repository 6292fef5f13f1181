WITH sizes AS (
    SELECT dataset, table_name, storage_tier = 'LONG_TERM' AS aged, coalesce(total_rows, 0) AS n,
           coalesce(total_logical_bytes, 0) AS logical, coalesce(physical_bytes, 0) AS physical,
           coalesce(time_travel_bytes, 0) AS replaced
    FROM ${latest_capture}
)
SELECT dataset, table_name, sum(n)::BIGINT AS row_count, sum(logical)::BIGINT AS logical_bytes,
       sum(physical)::BIGINT AS physical_bytes,
       sum(logical) / nullif(sum(physical), 0) AS compression_ratio,
       sum(logical) / nullif(sum(n), 0) AS bytes_per_row,
       sum(logical / 2 ** 30 * if(aged, 0.016, 0.023)) AS logical_usd,
       sum(physical / 2 ** 30 * if(aged, 0.02, 0.04) + replaced / 2 ** 30 * 0.04) AS physical_usd,
       sum(physical / 2 ** 30 * 0.020) AS cold_usd
FROM sizes
GROUP BY dataset, table_name

WITH days AS (
    SELECT *, partition_date < captured_on - age_limit AS moves
    FROM (SELECT *, unnest([30, 60, 90, 180, 365]) AS age_limit FROM ${latest_capture})
    WHERE dataset = 'silver' AND partition_date IS NOT NULL
),
costs AS (
    SELECT table_name, age_limit, count(*) FILTER (moves) AS days_moved,
           coalesce(sum(
               total_logical_bytes / 2 ** 30 * if(storage_tier = 'LONG_TERM', 0.016, 0.023)
           ) FILTER (moves), 0) AS hot_usd,
           coalesce(sum(physical_bytes) FILTER (moves), 0) / 2 ** 30 * 0.020 AS cold_usd
    FROM days
    GROUP BY ALL
),
reads AS (
    SELECT table_name, age_limit, count(DISTINCT request_id) AS requests,
           count(DISTINCT request_id) FILTER (
               moves AND partition_date BETWEEN coalesce(first_day, partition_date)
                   AND coalesce(last_day, partition_date)
           ) AS cold_requests
    FROM days LEFT JOIN scan_requests USING (dataset, table_name)
    GROUP BY ALL
)
FROM costs JOIN reads USING (table_name, age_limit)

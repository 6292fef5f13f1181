WITH charges AS (
    SELECT *, coalesce(list_unique(referenced_tables), 0)::BIGINT * 10 * 1048576 AS minimum,
           (total_bytes_processed + 1048575) // 1048576 * 1048576 AS metered,
           greatest(minimum, metered) AS modelled
    FROM ${finished_queries}
    WHERE total_bytes_processed > 0
)
SELECT cost_date, origin, count(*) AS queries, count(*) FILTER (minimum > metered) AS at_minimum,
       sum(total_bytes_processed)::BIGINT AS processed_bytes,
       sum(modelled)::BIGINT AS modelled_bytes,
       modelled_bytes - processed_bytes AS overhead_bytes,
       count(*) FILTER (total_bytes_billed IS DISTINCT FROM modelled) AS billed_otherwise
FROM charges
GROUP BY cost_date, origin

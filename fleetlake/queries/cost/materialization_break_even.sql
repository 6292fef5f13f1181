WITH means AS (
    SELECT workload, avg(total_bytes_billed) FILTER (run_mode = 'build') AS build,
           avg(total_bytes_billed) FILTER (run_mode = 'table') AS as_table,
           avg(total_bytes_billed) FILTER (run_mode = 'view') AS as_view
    FROM ${finished_queries}
    WHERE workload IS NOT NULL
    GROUP BY workload
)
SELECT workload, 30 * build + 30 * as_table AS table_month_bytes, 30 * as_view AS view_month_bytes,
       if(as_view > as_table, 30 * build / (as_view - as_table), NULL) AS break_even_queries
FROM means

SELECT cost_date, origin, count(*) AS queries,
       sum(coalesce(total_bytes_processed, 0))::BIGINT AS bytes_processed,
       sum(billed)::BIGINT AS bytes_billed, sum(billed) / 2 ** 40 * 6.25 AS estimated_cost
FROM ${finished_queries}
GROUP BY cost_date, origin

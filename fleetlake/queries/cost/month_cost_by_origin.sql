SELECT cost_date, origin, count(*) AS queries,
       (sum(total_bytes_billed) * 100 + (1::BIGINT << 29)) // (1::BIGINT << 30) / 100 AS gib_billed,
       (sum(total_bytes_billed) * 62500 + (1::BIGINT << 39)) // (1::BIGINT << 40) / 10000 AS usd
FROM ${finished_queries}
WHERE cost_date >= DATE '2026-06-01'
GROUP BY ALL
ORDER BY cost_date, origin

SELECT cost_date, sum(billed) / 2 ** 40 * 6.25 AS daily_usd,
       sum(sum(billed)) OVER so_far / 2 ** 40 * 6.25 AS month_to_date_usd,
       sum(sum(billed)) OVER so_far > (1::BIGINT << 40) AS over_allowance
FROM ${finished_queries}
GROUP BY cost_date
WINDOW so_far AS (PARTITION BY date_trunc('month', cost_date) ORDER BY cost_date)

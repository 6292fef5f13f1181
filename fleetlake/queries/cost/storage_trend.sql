WITH active AS (
    SELECT *, if(storage_tier = 'ACTIVE', coalesce(total_logical_bytes, 0), 0) AS bytes
    FROM table_partitions
)
SELECT captured_on AS cost_date, sum(if(dataset = 'bronze', bytes, 0))::BIGINT AS bronze_bytes,
       sum(if(dataset = 'silver', bytes, 0))::BIGINT AS silver_bytes,
       sum(if(dataset = 'gold', bytes, 0))::BIGINT AS gold_bytes
FROM active
GROUP BY captured_on

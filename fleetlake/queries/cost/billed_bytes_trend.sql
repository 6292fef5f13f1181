SELECT cost_date, sum(if(origin = 'pipeline', billed, 0))::BIGINT AS scheduled_bytes,
       sum(if(origin = 'manual', billed, 0))::BIGINT AS manual_bytes
FROM ${finished_queries}
GROUP BY cost_date

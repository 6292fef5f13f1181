SELECT cost_date, 'query' AS category, 'pipeline' AS component,
       unnest(['queries', 'bytes_processed', 'bytes_billed', 'estimated_cost']) AS metric
FROM (
    SELECT cost_date FROM ${cost_daily}
    EXCEPT SELECT cost_date FROM ${finished_queries} WHERE origin = 'pipeline'
)

WITH own AS (
    SELECT destination_table AS name,
           coalesce(sum(total_bytes_billed) FILTER (job_type = 'QUERY' AND state = 'DONE'), 0)
               AS bytes
    FROM query_jobs
    WHERE destination_table IS NOT NULL
    GROUP BY name
)
SELECT built.name AS table_name, built.bytes::BIGINT AS own_bytes,
       count(*) FILTER (hops > 0) AS ancestors, max(hops) AS depth,
       sum(ancestor.bytes)::BIGINT AS total_bytes
FROM own built
JOIN ${table_distances} ON downstream = built.name
LEFT JOIN own ancestor ON ancestor.name = upstream
GROUP BY built.name, built.bytes

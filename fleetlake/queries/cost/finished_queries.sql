SELECT * EXCLUDE (job_type, state), (creation_time AT TIME ZONE 'UTC')::DATE AS cost_date,
       CASE WHEN user_email LIKE 'pipeline-runner%' THEN 'pipeline' ELSE 'manual' END AS origin,
       coalesce(total_bytes_billed, 0) AS billed
FROM query_jobs
WHERE job_type = 'QUERY' AND state = 'DONE'

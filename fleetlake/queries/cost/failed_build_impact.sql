SELECT (creation_time AT TIME ZONE 'UTC')::DATE AS job_date, downstream AS table_name, hops,
       upstream AS cause
FROM query_jobs JOIN ${table_distances} ON upstream = destination_table
WHERE error_reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_date, downstream ORDER BY hops, upstream) = 1

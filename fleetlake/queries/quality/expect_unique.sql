SELECT session_id, count(*) AS row_count, min(dt) AS first_dt, max(dt) AS last_dt
FROM bronze_sessions
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING count(*) > 1

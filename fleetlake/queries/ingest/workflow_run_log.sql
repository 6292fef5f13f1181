WITH attempts AS (
    SELECT attempt, ${latest_delivery} + ahead AS run_date
    FROM (VALUES (1, -2), (2, -1), (3, 0), (4, 0), (5, 365)) AS planned(attempt, ahead)
),
judged AS (
    SELECT *,
           (SELECT count(*) FROM bronze_readings WHERE dt = run_date) AS readings,
           (SELECT count(*) FROM bronze_sessions WHERE dt = run_date) AS sessions,
           (SELECT count(*) FROM bronze_devices WHERE dt = run_date) AS devices,
           (SELECT count(*) FROM bronze_users WHERE dt = run_date) AS users,
           run_date IN (SELECT batch_date FROM ${quality_gate} WHERE blocked) AS blocked
    FROM attempts
),
runs AS (
    SELECT *, devices > 0 AND users > 0 AS delivered,
           max(if(delivered AND NOT blocked, run_date - 90, NULL)) OVER (ORDER BY attempt) AS cutoff
    FROM judged
),
arrivals AS (
    SELECT event_date, min(batch_date) AS arrived FROM ${valid_readings}
    GROUP BY device_id, ts, event_date
),
tiers AS (
    SELECT attempt, count(arrived) AS stored, count(*) FILTER (event_date < cutoff) AS cold_rows
    FROM runs LEFT JOIN arrivals ON arrived <= run_date
    GROUP BY attempt
)
SELECT attempt, run_date, if(delivered AND NOT blocked, 'succeeded', 'failed') AS outcome,
       CASE WHEN NOT delivered THEN 'missing_delivery' WHEN blocked THEN 'quality_gate' END
           AS failure,
       if(delivered, readings, NULL) AS readings_rows,
       if(delivered, sessions, NULL) AS sessions_rows,
       if(delivered, devices, NULL) AS devices_rows,
       if(delivered, users, NULL) AS users_rows,
       cold_rows - lag(cold_rows, 1, 0) OVER (ORDER BY attempt) AS archived_rows,
       archived_rows AS deleted_rows, stored - cold_rows AS hot_rows, cold_rows
FROM runs JOIN tiers USING (attempt)

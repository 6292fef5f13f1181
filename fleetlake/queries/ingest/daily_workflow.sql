WITH run AS (
    SELECT batch_date AS today, blocked FROM ${quality_gate} WHERE today = ${latest_delivery}
),
aged AS (SELECT *, (SELECT today FROM run) - event_date AS age FROM ${silver_readings}),
published AS (FROM aged WHERE age <= 7 AND NOT (SELECT blocked FROM run)),
sizes(table_name, row_count) AS (
    SELECT 'users', count(*) FROM ${current_users}
    UNION ALL SELECT 'devices', count(*) FROM ${current_devices}
    UNION ALL SELECT 'readings', count(*) FROM aged WHERE age <= 90 OR (SELECT blocked FROM run)
    UNION ALL
    SELECT 'cold_readings', count(*) FROM aged WHERE age > 90 AND NOT (SELECT blocked FROM run)
    UNION ALL SELECT 'quarantine', count(*) FROM ${quarantine_readings}
    UNION ALL SELECT 'quality_report', 8
    UNION ALL
    SELECT 'sessions', count(*)
    FROM ${session_versions} JOIN run
      ON batch_date <= today AND (replaced_on IS NULL OR replaced_on > today)
    UNION ALL
    SELECT 'cost_daily', 9 + 4 * count(DISTINCT origin)
    FROM ${finished_queries} JOIN run ON cost_date = today
    UNION ALL
    SELECT 'user_daily_metrics', count(DISTINCT (user_id, event_date))
    FROM published JOIN ${current_devices} USING (device_id)
    UNION ALL
    SELECT 'device_health', count(*)
    FROM ${current_devices} JOIN range(8) AS days(back) ON activated_on <= dt - back::INT
    WHERE back <= (SELECT max(age) FROM published)
)
SELECT *, (SELECT if(blocked, 'failed', 'succeeded') FROM run) AS outcome FROM sizes

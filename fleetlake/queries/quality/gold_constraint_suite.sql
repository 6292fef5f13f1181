WITH ledger AS (FROM ${cost_daily} WHERE cost_date >= ${latest_delivery} - 7),
report AS (FROM ${quality_report} WHERE batch_date >= ${latest_delivery} - 7),
metrics AS (FROM ${user_daily_metrics} WHERE metric_date >= ${latest_delivery} - 7),
health AS (FROM ${device_health} WHERE metric_date >= ${latest_delivery} - 7),
counts(table_name, column_name, rule, violations) AS (
    SELECT 'cost_daily', 'cost_date,category,component,metric', 'unique', count(*)
        FROM (SELECT 1 FROM ledger
              GROUP BY cost_date, category, component, metric HAVING count(*) > 1)
    UNION ALL SELECT 'cost_daily', 'value', 'not_null', count(*) - count(value) FROM ledger
    UNION ALL SELECT 'cost_daily', 'value', 'range', count(*) FROM ledger WHERE value < 0
    UNION ALL SELECT 'cost_daily', 'category', 'accepted_values', count(*)
        FROM ledger WHERE category NOT IN ('query', 'storage')
    UNION ALL SELECT 'cost_daily', 'unit', 'accepted_values', count(*)
        FROM ledger WHERE unit NOT IN ('bytes', 'count', 'usd')
    UNION ALL SELECT 'quality_report', 'batch_date,check_name', 'unique', count(*)
        FROM (SELECT 1 FROM report GROUP BY batch_date, check_name HAVING count(*) > 1)
    UNION ALL SELECT 'quality_report', 'check_name', 'not_null', count(*)
        FROM report WHERE check_name IS NULL
    UNION ALL SELECT 'quality_report', 'severity', 'accepted_values', count(*)
        FROM report WHERE severity NOT IN ('blocking', 'warning')
    UNION ALL SELECT 'quality_report', 'status', 'accepted_values', count(*)
        FROM report WHERE status NOT IN ('pass', 'warn', 'fail')
    UNION ALL SELECT 'user_daily_metrics', 'user_id,metric_date', 'unique', count(*)
        FROM (SELECT 1 FROM metrics GROUP BY user_id, metric_date HAVING count(user_id) > 1)
    UNION ALL SELECT 'user_daily_metrics', 'user_id', 'not_null', count(*)
        FROM metrics WHERE user_id IS NULL
    UNION ALL SELECT 'user_daily_metrics', 'user_id', 'relationship', count(user_id)
        FROM metrics ANTI JOIN ${current_users} USING (user_id)
    UNION ALL SELECT 'user_daily_metrics', 'steps', 'range', count(*) FROM metrics WHERE steps < 0
    UNION ALL SELECT 'user_daily_metrics', 'sleep_minutes', 'range', count(*)
        FROM metrics WHERE sleep_minutes NOT BETWEEN 0 AND 1440
    UNION ALL SELECT 'user_daily_metrics', 'hr_avg', 'range', count(*)
        FROM metrics WHERE hr_avg NOT BETWEEN 30 AND 250
    UNION ALL SELECT 'device_health', 'device_id,metric_date', 'unique', count(*)
        FROM (SELECT 1 FROM health GROUP BY device_id, metric_date HAVING count(*) > 1)
    UNION ALL SELECT 'device_health', 'device_id', 'not_null', count(*)
        FROM health WHERE device_id IS NULL
    UNION ALL SELECT 'device_health', 'completeness', 'range', count(*)
        FROM health WHERE completeness NOT BETWEEN 0 AND 1
)
SELECT *, violations = 0 AS passed FROM counts

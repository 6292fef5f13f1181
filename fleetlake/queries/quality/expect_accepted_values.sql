SELECT 'bronze_sessions' AS table_name, 'kind' AS column_name, kind AS bad_value,
       count(*) AS row_count
FROM bronze_sessions
WHERE kind NOT IN ('sleep', 'day', 'workout')
GROUP BY kind
UNION ALL
SELECT 'bronze_users', 'age_band', age_band, count(*)
FROM bronze_users
WHERE age_band NOT IN ('18-24', '25-34', '35-44', '45-54', '55-64', '65+')
GROUP BY age_band

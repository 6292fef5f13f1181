WITH archived AS (
    FROM ${silver_readings} WHERE event_date < ${latest_delivery}
),
replayed AS (FROM archived WHERE batch_date = ${latest_delivery}),
stored AS (
    SELECT 'merge' AS write_mode, * FROM archived
    UNION ALL SELECT 'replace', * FROM replayed
    UNION ALL SELECT 'replace', * FROM archived ANTI JOIN replayed USING (event_date)
)
SELECT write_mode, event_date, count(*) AS row_count,
       count(*) FILTER (batch_date = ${latest_delivery}) AS replayed_rows,
       sum(heart_rate)::BIGINT AS hr_sum
FROM stored
GROUP BY write_mode, event_date

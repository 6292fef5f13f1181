WITH copied AS (
    SELECT table_name, data_day AS partition_date, sum(record_count)::BIGINT AS cold_rows
    FROM ${current_snapshots} JOIN cold_manifests USING (snapshot_id)
    GROUP BY ALL
),
compared AS (
    SELECT table_name, partition_date, total_rows AS hot_rows, cold_rows,
           if(cold_rows IS NULL, 'missing', if(cold_rows = total_rows, 'verified', 'mismatch'))
               AS status
    FROM ${archive_plan} LEFT JOIN copied USING (table_name, partition_date)
)
SELECT *, status = 'verified'
          AND table_name NOT IN (SELECT table_name FROM compared WHERE status = 'mismatch')
          AS may_purge
FROM compared

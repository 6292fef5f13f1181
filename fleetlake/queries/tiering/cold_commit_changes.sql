WITH own AS (SELECT snapshot_id, data_day, path, record_count FROM ${manifest_paths}),
inherited AS (
    SELECT child.snapshot_id, data_day, path, record_count
    FROM cold_snapshots child JOIN own ON own.snapshot_id = child.parent_id
),
sides AS (
    SELECT *, path IN (SELECT path FROM ${object_paths}) AS listed,
           bool_and(is_own) OVER file = bool_or(is_own) OVER file AS one_sided
    FROM (SELECT *, true AS is_own FROM own UNION ALL SELECT *, false FROM inherited)
    WINDOW file AS (PARTITION BY snapshot_id, data_day, path)
),
days AS (
    SELECT snapshot_id, data_day,
           count(*) FILTER (one_sided AND is_own) AS files_added,
           count(*) FILTER (one_sided AND NOT is_own) AS files_removed,
           sum(if(is_own, 0, record_count))::BIGINT AS rows_before,
           sum(if(is_own, record_count, 0))::BIGINT AS rows_after,
           bool_and(is_own OR listed) AS intact
    FROM sides
    GROUP BY ALL
)
SELECT snapshot_id, data_day, table_name, files_added, files_removed, rows_before, rows_after,
       rows_after < rows_before AS shrunk,
       CASE WHEN files_removed > 0 THEN
           intact AND parent_id IN (SELECT snapshot_id FROM ${snapshot_retention} WHERE NOT expired)
       END AS restorable
FROM days JOIN cold_snapshots USING (snapshot_id)
WHERE files_added + files_removed > 0

WITH snapshots AS (FROM ${snapshot_retention}), orphans AS (FROM ${orphan_files})
SELECT name AS table_name,
       (SELECT count(*) FROM snapshots s WHERE s.table_name = name) AS snapshots_before,
       (SELECT count(*) FROM snapshots s WHERE s.table_name = name AND NOT expired)
           AS snapshots_after,
       (SELECT count(*) FROM orphans o WHERE o.table_name = name) AS orphan_files,
       coalesce((SELECT sum(size_bytes) FROM orphans o WHERE o.table_name = name), 0)::BIGINT
           AS bytes_freed
FROM (SELECT table_name AS name FROM cold_snapshots UNION SELECT table_name FROM cold_objects)

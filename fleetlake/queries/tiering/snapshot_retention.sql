SELECT snapshot_id, table_name, committed_at,
       row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) = 1
           AS is_current,
       NOT is_current AND committed_at < TIMESTAMPTZ '2026-06-20 09:00:00+00' AS expired
FROM cold_snapshots

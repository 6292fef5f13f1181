SELECT snapshot_id, table_name FROM ${snapshot_retention} WHERE is_current

SELECT table_name, file_path, data_day, record_count, file_size_bytes
FROM ${manifest_paths} JOIN ${current_snapshots} USING (snapshot_id)
WHERE path NOT IN (SELECT path FROM ${object_paths})

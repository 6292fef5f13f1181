SELECT object_path, table_name, coalesce(size_bytes, 0) AS size_bytes, modified_at,
       path IN (SELECT path FROM ${manifest_paths}) AS was_referenced
FROM ${object_paths}
WHERE (modified_at IS NULL OR modified_at <= TIMESTAMPTZ '2026-06-27 08:00:00+00')
  AND path NOT IN (
      SELECT path FROM ${manifest_paths} JOIN ${snapshot_retention} USING (snapshot_id)
      WHERE NOT expired
  )

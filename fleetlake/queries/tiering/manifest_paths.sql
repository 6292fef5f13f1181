SELECT *,
       if(contains(file_path, '://'), file_path[strpos(file_path, '://') + 3:], file_path) AS path
FROM cold_manifests

SELECT *,
       if(contains(object_path, '://'), object_path[strpos(object_path, '://') + 3:], object_path)
           AS path
FROM cold_objects
WHERE is_file

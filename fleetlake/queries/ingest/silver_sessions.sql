SELECT * EXCLUDE (replaced_on) FROM ${session_versions} WHERE replaced_on IS NULL

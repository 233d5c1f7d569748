-- Listed files (not folders) with their top-level prefix.
SELECT path,
       CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) || '/' ELSE path END AS prefix,
       length, modified_at
FROM lake_files
WHERE NOT ends_with(path, '/')

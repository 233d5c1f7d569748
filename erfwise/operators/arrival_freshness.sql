-- Per top-level prefix: files, newest modification and whether it is older than 6 hours
-- before 2025-02-01 00:00 UTC.
WITH f AS (
  SELECT CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) || '/' ELSE path END AS prefix,
         modified_at
  FROM lake_files WHERE NOT ends_with(path, '/')
)
SELECT prefix, count(*) AS file_count, max(modified_at) AS latest,
       max(modified_at) < TIMESTAMPTZ '2025-02-01 00:00:00+00' - INTERVAL 6 HOURS AS is_stale
FROM f
GROUP BY prefix

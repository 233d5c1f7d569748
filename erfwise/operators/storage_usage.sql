-- Files and bytes per top-level prefix plus a total row, against a 5 GiB quota.
WITH f AS (
  SELECT CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) || '/' ELSE path END AS prefix,
         length
  FROM lake_files WHERE NOT ends_with(path, '/')
)
SELECT prefix, count(*) AS file_count, CAST(sum(length) AS BIGINT) AS bytes,
       sum(length) > 5368709120 AS over_quota
FROM f
GROUP BY ROLLUP (prefix)

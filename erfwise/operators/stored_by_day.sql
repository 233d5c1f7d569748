-- What the lake would hold each day through 2025-02-01 had its lifecycle rules always run (quota 5 GiB).
WITH files AS (
  SELECT f.path, f.length, f.modified_at::date AS day,
         (SELECT min(f.modified_at::date + after_days::int) FROM retention_rules
          WHERE action = 'EXPIRE' AND starts_with(f.path, prefix)) AS gone,
         (SELECT min(f.modified_at::date + after_days::int) FROM retention_rules
          WHERE action = 'TRANSITION' AND starts_with(f.path, prefix)) AS cold
  FROM lake_files f
  WHERE NOT ends_with(f.path, '/') AND f.modified_at::date <= DATE '2025-02-01'),
days AS (
  SELECT unnest(generate_series(min(day), DATE '2025-02-01', INTERVAL 1 DAY))::date AS day FROM files)
SELECT d.day, count(f.path) AS file_count, coalesce(sum(f.length), 0)::bigint AS bytes,
       coalesce(sum(f.length) FILTER (f.cold <= d.day), 0)::bigint AS cold_bytes,
       coalesce(sum(f.length), 0) > 5368709120 AS over_quota
FROM days d LEFT JOIN files f ON f.day <= d.day AND (f.gone IS NULL OR f.gone > d.day)
GROUP BY d.day

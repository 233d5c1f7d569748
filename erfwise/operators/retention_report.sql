-- Every file's age on 2025-02-01 and the action of its longest matching retention rule.
WITH f AS (
  SELECT path, CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM lake_files WHERE NOT ends_with(path, '/')
), m AS (
  SELECT f.path, f.day, r.rule_id, r.action, r.after_days,
         row_number() OVER (PARTITION BY f.path ORDER BY length(r.prefix) DESC NULLS LAST) AS rn
  FROM f LEFT JOIN retention_rules r ON starts_with(f.path, r.prefix)
)
SELECT path, rule_id, CAST(date_diff('day', day, DATE '2025-02-01') AS INTEGER) AS age_days,
       CASE WHEN rule_id IS NULL THEN 'NONE'
            WHEN date_diff('day', day, DATE '2025-02-01') >= after_days THEN action
            ELSE 'KEEP' END AS action
FROM m
WHERE rn = 1

-- Alert lines split into kind and detail, one per distinct line.
WITH lines AS (
  SELECT log_file, byte_offset, any_value(value) AS raw
  FROM log_lines GROUP BY log_file, byte_offset
)
SELECT log_file, byte_offset,
       regexp_extract(raw, '(?s)^!! ALERT: (.*?) !! - (.*)$', 1) AS kind,
       regexp_extract(raw, '(?s)^!! ALERT: (.*?) !! - (.*)$', 2) AS detail
FROM lines
WHERE starts_with(raw, '!! ALERT: ') AND regexp_matches(raw, '(?s)^!! ALERT: (.*?) !! - (.*)$')

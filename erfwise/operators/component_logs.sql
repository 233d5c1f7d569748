-- Records of the LakeIngest component.
WITH lines AS (
  SELECT log_file, byte_offset, any_value(value) AS raw
  FROM log_lines GROUP BY log_file, byte_offset
), flagged AS (
  SELECT *, CASE WHEN regexp_matches(raw, '^\s*\{.*\}\s*$', 's') AND json_valid(raw)
                 THEN raw END AS j
  FROM lines
), records AS (
  SELECT log_file, byte_offset, raw, coalesce(json_type(j) = 'OBJECT', false) AS is_json,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.timestamp') = 'VARCHAR'
              AND regexp_matches(json_extract_string(j, '$.timestamp'),
                                 '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$')
         THEN TRY_CAST(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '') AS TIMESTAMP)
    END AS timestamp,
    CASE WHEN json_type(j, '$.level') = 'VARCHAR' THEN json_extract_string(j, '$.level') END AS level,
    CASE WHEN json_type(j, '$.component') = 'VARCHAR' THEN json_extract_string(j, '$.component') END AS component,
    CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message,
    CASE WHEN json_type(j, '$.file') = 'VARCHAR' THEN json_extract_string(j, '$.file') END AS file,
    CASE WHEN json_type(j, '$.line') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.line') AS INTEGER) END AS line,
    CASE WHEN json_type(j, '$.exception') = 'VARCHAR' THEN json_extract_string(j, '$.exception') END AS exception,
    CASE WHEN json_type(j, '$.mount_point') = 'VARCHAR' THEN json_extract_string(j, '$.mount_point') END AS mount_point,
    CASE WHEN json_type(j, '$.path') = 'VARCHAR' THEN json_extract_string(j, '$.path') END AS path,
    CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN json_extract_string(j, '$.source') END AS source,
    CASE WHEN json_type(j, '$.destination') = 'VARCHAR' THEN json_extract_string(j, '$.destination') END AS destination,
    CASE WHEN json_type(j, '$.error') = 'VARCHAR' THEN json_extract_string(j, '$.error') END AS error,
    CASE WHEN json_type(j, '$.error_type') = 'VARCHAR' THEN json_extract_string(j, '$.error_type') END AS error_type,
    CASE WHEN json_type(j, '$.reason') = 'VARCHAR' THEN json_extract_string(j, '$.reason') END AS reason,
    CASE WHEN json_type(j, '$.issue') = 'VARCHAR' THEN json_extract_string(j, '$.issue') END AS issue,
    CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
    CASE WHEN json_type(j, '$.file_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.file_count') AS BIGINT) END AS file_count,
    CASE WHEN json_type(j, '$.expected') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.expected') AS BIGINT) END AS expected,
    CASE WHEN json_type(j, '$.found') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.found') AS BIGINT) END AS found,
    CASE WHEN json_type(j, '$.row_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.row_count') AS BIGINT) END AS row_count,
    CASE WHEN json_type(j, '$.rows_processed') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.rows_processed') AS BIGINT) END AS rows_processed,
    CASE WHEN json_type(j, '$.execution_time_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(j, '$.execution_time_seconds') AS DOUBLE) END AS execution_time_seconds
  FROM flagged
)
SELECT log_file, byte_offset, timestamp, level, message FROM records
WHERE is_json AND component = 'LakeIngest'

-- Per declared landed column: non-null cells checked and those that do not fit the type.
WITH split AS (
  SELECT file_path, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fields
  FROM landing_csv_lines
), cells AS (
  SELECT d.file_path, d.line_no, i AS column_index, h.fields[i] AS column_name,
         CASE WHEN i <= len(d.fields) THEN nullif(d.fields[i], '') END AS value
  FROM split d
  JOIN split h ON h.file_path = d.file_path AND h.line_no = 1,
  LATERAL (SELECT unnest(generate_series(1, len(h.fields))) AS i)
  WHERE d.line_no > 1
)
, declared(column_name) AS (
  VALUES ('sale_id'), ('date'), ('region'), ('suburb'), ('property_type'), ('price_zar'),
         ('sq_meters'), ('price_per_sqm'), ('is_luxury'), ('contract_id'), ('compliance_status'),
         ('agent_note')
), checked AS (
  SELECT lower(trim(column_name)) AS column_name, value FROM cells WHERE value IS NOT NULL
), judged AS (
  SELECT column_name,
    CASE column_name
      WHEN 'date' THEN NOT coalesce(regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                    AND try_strptime(value, '%Y-%m-%d') IS NOT NULL, false)
      WHEN 'price_zar' THEN NOT coalesce(regexp_matches(value, '^[+-]?[0-9]+$')
                                         AND TRY_CAST(value AS BIGINT) IS NOT NULL, false)
      WHEN 'contract_id' THEN NOT coalesce(regexp_matches(value, '^[+-]?[0-9]+$')
                                           AND TRY_CAST(value AS BIGINT) IS NOT NULL, false)
      WHEN 'sq_meters' THEN NOT coalesce(regexp_matches(value, '^[+-]?[0-9]+$')
                                         AND TRY_CAST(value AS INTEGER) IS NOT NULL, false)
      WHEN 'price_per_sqm' THEN NOT regexp_matches(
                                  value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
      WHEN 'is_luxury' THEN lower(value) NOT IN ('true', 'false')
      ELSE false END AS bad
  FROM checked
)
SELECT d.column_name, count(j.column_name) AS checked, count(*) FILTER (WHERE j.bad) AS bad_count
FROM declared d LEFT JOIN judged j USING (column_name)
GROUP BY d.column_name

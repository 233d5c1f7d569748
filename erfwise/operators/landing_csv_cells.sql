-- Landed CSV data lines as (file, line, header position, header name, value) cells.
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
SELECT * FROM cells

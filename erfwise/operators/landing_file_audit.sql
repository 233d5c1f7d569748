-- Per listed landing file: shape by header, data rows, ragged rows and files with the same lines.
WITH listed AS (
  SELECT path AS file_path, length FROM lake_files
  WHERE starts_with(path, 'landing/') AND NOT ends_with(path, '/')
), per_line AS (
  SELECT file_path, line_no, line,
         len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS n
  FROM landing_csv_lines
), per_file AS (
  SELECT file_path,
         any_value(line) FILTER (WHERE line_no = 1) AS header,
         any_value(n) FILTER (WHERE line_no = 1) AS header_n,
         count(*) FILTER (WHERE line_no > 1) AS data_rows,
         string_agg(line, chr(10) ORDER BY line_no) AS content,
         count(*) AS line_count
  FROM per_line GROUP BY file_path
), ragged AS (
  SELECT p.file_path, count(*) AS ragged_rows
  FROM per_line p JOIN per_file f USING (file_path)
  WHERE p.line_no > 1 AND p.n IS DISTINCT FROM f.header_n
  GROUP BY p.file_path
), audited AS (
  SELECT l.file_path, l.length,
         CASE WHEN f.header IS NULL THEN 'empty'
              WHEN list_sort(list_distinct(list_transform(string_split(f.header, ','), lambda x: lower(trim(x)))))
                   = ['date', 'is_luxury', 'price_per_sqm', 'price_zar', 'property_type', 'region',
                      'sale_id', 'sq_meters', 'suburb'] THEN 'market'
              WHEN list_sort(list_distinct(list_transform(string_split(f.header, ','), lambda x: lower(trim(x)))))
                   = ['compliance_status', 'contract_id'] THEN 'compliance'
              ELSE 'other' END AS shape,
         coalesce(f.data_rows, 0) AS data_rows, coalesce(r.ragged_rows, 0) AS ragged_rows,
         coalesce(f.line_count, 0) AS line_count, coalesce(f.content, '') AS content
  FROM listed l LEFT JOIN per_file f USING (file_path) LEFT JOIN ragged r USING (file_path)
)
SELECT file_path, length, shape, data_rows, ragged_rows,
       count(*) OVER (PARTITION BY line_count, content) AS same_content
FROM audited

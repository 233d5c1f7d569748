-- Groups of landed CSV files with identical lines: first arrival, count and all paths.
WITH files AS (
  SELECT file_path, min(arrived_at) AS arrived_at, count(*) AS n,
         string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM landing_csv_lines
  GROUP BY file_path
)
SELECT arg_min(file_path, (arrived_at, file_path)) AS first_file, min(arrived_at) AS first_arrived_at,
       count(*) AS copies, list_sort(list(file_path)) AS files
FROM files
GROUP BY n, content
HAVING count(*) >= 2

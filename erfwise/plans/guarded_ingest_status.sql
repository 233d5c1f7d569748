-- Status of the guarded reload of landed market files.
WITH listed AS (
  SELECT path, length FROM lake_files
  WHERE starts_with(path, 'landing/sync_raw/') AND NOT ends_with(path, '/')
), heads AS (
  SELECT file_path,
         list_sort(list_distinct(list_transform(string_split(line, ','), lambda x: lower(trim(x)))))
           = ['date', 'is_luxury', 'price_per_sqm', 'price_zar', 'property_type', 'region',
              'sale_id', 'sq_meters', 'suburb'] AS is_market
  FROM landing_csv_lines WHERE line_no = 1
), rows_ AS (
  SELECT file_path, count(*) AS data_rows FROM landing_csv_lines WHERE line_no > 1 GROUP BY 1
), files AS (
  SELECT l.path, coalesce(h.is_market, false) AS is_market, coalesce(r.data_rows, 0) AS data_rows
  FROM listed l LEFT JOIN heads h ON h.file_path = l.path LEFT JOIN rows_ r ON r.file_path = l.path
  WHERE l.length > 0
), s AS (
  SELECT (SELECT count(*) FROM listed) AS files_listed,
         count(*) FILTER (WHERE is_market) AS files_loaded,
         count(*) FILTER (WHERE NOT is_market) AS files_rejected,
         coalesce(sum(data_rows) FILTER (WHERE is_market), 0) AS rows_processed
  FROM files
)
SELECT CASE WHEN files_loaded + files_rejected = 0 THEN 'SKIPPED_NO_DATA' ELSE 'SUCCESS' END AS status,
       files_listed,
       CASE WHEN files_loaded + files_rejected = 0 THEN 0 ELSE files_loaded END AS files_loaded,
       CASE WHEN files_loaded + files_rejected = 0 THEN 0 ELSE files_rejected END AS files_rejected,
       CAST(CASE WHEN files_loaded + files_rejected = 0 THEN 0 ELSE rows_processed END AS BIGINT)
         AS rows_processed
FROM s

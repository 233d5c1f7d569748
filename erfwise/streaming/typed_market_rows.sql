-- Data lines of market-shaped landed files, typed by header name.
WITH split AS (
  SELECT file_path, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fields
  FROM landing_csv_lines
), heads AS (
  SELECT file_path, list_transform(string_split(line, ','), lambda x: lower(trim(x))) AS names
  FROM landing_csv_lines
  WHERE line_no = 1
    AND len(string_split(line, ',')) = 9
    AND list_sort(list_transform(string_split(line, ','), lambda x: lower(trim(x))))
        = ['date', 'is_luxury', 'price_per_sqm', 'price_zar', 'property_type', 'region',
           'sale_id', 'sq_meters', 'suburb']
), cells AS (
  SELECT d.file_path, d.line_no,
         nullif(d.fields[list_position(h.names, 'sale_id')], '') AS sale_id,
         nullif(d.fields[list_position(h.names, 'date')], '') AS date,
         nullif(d.fields[list_position(h.names, 'region')], '') AS region,
         nullif(d.fields[list_position(h.names, 'suburb')], '') AS suburb,
         nullif(d.fields[list_position(h.names, 'property_type')], '') AS property_type,
         nullif(d.fields[list_position(h.names, 'price_zar')], '') AS price_zar,
         nullif(d.fields[list_position(h.names, 'sq_meters')], '') AS sq_meters,
         nullif(d.fields[list_position(h.names, 'price_per_sqm')], '') AS price_per_sqm,
         nullif(d.fields[list_position(h.names, 'is_luxury')], '') AS is_luxury
  FROM split d JOIN heads h USING (file_path)
  WHERE d.line_no > 1
)
SELECT file_path, line_no, sale_id,
       CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       region, suburb, property_type,
       CASE WHEN regexp_matches(price_zar, '^[+-]?[0-9]+$') THEN TRY_CAST(price_zar AS BIGINT) END
         AS price_zar,
       CASE WHEN regexp_matches(sq_meters, '^[+-]?[0-9]+$') THEN TRY_CAST(sq_meters AS INTEGER) END
         AS sq_meters,
       CASE WHEN regexp_matches(price_per_sqm, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(price_per_sqm AS DOUBLE) END AS price_per_sqm,
       CASE lower(is_luxury) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_luxury
FROM cells

-- Null count and percentage of every raw sales column.
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE sale_id IS NULL) AS sale_id,
         count(*) FILTER (WHERE date IS NULL) AS date,
         count(*) FILTER (WHERE region IS NULL) AS region,
         count(*) FILTER (WHERE suburb IS NULL) AS suburb,
         count(*) FILTER (WHERE property_type IS NULL) AS property_type,
         count(*) FILTER (WHERE price_zar IS NULL) AS price_zar,
         count(*) FILTER (WHERE sq_meters IS NULL) AS sq_meters,
         count(*) FILTER (WHERE source_file IS NULL) AS source_file,
         count(*) FILTER (WHERE landed_at IS NULL) AS landed_at
  FROM property_sales
)
SELECT column_name, null_count, null_count * 100.0 / n AS null_pct
FROM (UNPIVOT c ON sale_id, date, region, suburb, property_type, price_zar, sq_meters,
                   source_file, landed_at INTO NAME column_name VALUE null_count)

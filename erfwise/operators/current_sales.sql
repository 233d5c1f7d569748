-- The latest landed clean version of every sale id.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY sale_id
           ORDER BY landed_at DESC, source_file DESC NULLS LAST, price_zar DESC NULLS LAST,
                    sq_meters DESC NULLS LAST, date DESC NULLS LAST, region DESC NULLS LAST,
                    suburb DESC NULLS LAST, property_type DESC NULLS LAST) AS rn
  FROM property_sales
  WHERE price_zar IS NOT NULL AND sq_meters > 0
)
SELECT sale_id, date, region, suburb, property_type, price_zar, sq_meters, source_file, landed_at,
       price_zar / sq_meters AS price_per_sqm, price_zar > 3000000 AS is_luxury
FROM ranked
WHERE rn = 1

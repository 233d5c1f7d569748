-- Cleaned sales: rows with a price and a positive area, with price per m² and the luxury flag.
SELECT sale_id, date, region, suburb, property_type, price_zar, sq_meters, source_file, landed_at,
       price_zar / sq_meters AS price_per_sqm,
       price_zar > 3000000 AS is_luxury
FROM property_sales
WHERE price_zar IS NOT NULL AND sq_meters > 0

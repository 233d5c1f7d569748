-- Every sale with price per m² rounded half away from zero to 2 places and the luxury flag.
SELECT sale_id, date, region, suburb, property_type, price_zar, sq_meters, source_file, landed_at,
       CASE WHEN price_zar IS NOT NULL AND sq_meters <> 0 THEN
         sign(price_zar) * sign(sq_meters)
           * ((200 * abs(price_zar) + abs(sq_meters)) // (2 * abs(sq_meters))) / 100.0
       END AS price_per_sqm,
       price_zar > 3000000 AS is_luxury
FROM property_sales

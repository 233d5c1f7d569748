-- Raw sales rows that cleaning drops, with the reason.
SELECT sale_id, date, region, suburb, property_type, price_zar, sq_meters, source_file, landed_at,
       CASE WHEN price_zar IS NULL THEN 'NULL_PRICE' ELSE 'BAD_AREA' END AS reject_reason
FROM property_sales
WHERE NOT coalesce(price_zar IS NOT NULL AND sq_meters > 0, false)

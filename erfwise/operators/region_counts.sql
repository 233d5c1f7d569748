-- Clean sales per region value.
SELECT region, count(*) AS count
FROM property_sales
WHERE price_zar IS NOT NULL AND sq_meters > 0
GROUP BY region

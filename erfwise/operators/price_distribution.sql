-- Every clean sale's region, price and luxury flag, by region (nulls first) then price.
SELECT region, price_zar, price_zar > 3000000 AS is_luxury
FROM property_sales
WHERE price_zar IS NOT NULL AND sq_meters > 0
ORDER BY region ASC NULLS FIRST, price_zar ASC

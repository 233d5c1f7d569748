-- Ten (region, suburb) groups of 3+ clean sales with the highest rounded mean price per m².
WITH g AS (
  SELECT region, suburb, sum(price_zar) AS s, count(*) AS n,
         round(avg(price_zar / sq_meters), 0) AS avg_price_per_sqm
  FROM property_sales
  WHERE price_zar IS NOT NULL AND sq_meters > 0
  GROUP BY region, suburb
  HAVING count(*) >= 3
)
SELECT region, suburb,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) AS avg_price,
       avg_price_per_sqm,
       n AS sales_volume
FROM g
ORDER BY avg_price_per_sqm DESC, region ASC NULLS FIRST, suburb ASC NULLS FIRST
LIMIT 10

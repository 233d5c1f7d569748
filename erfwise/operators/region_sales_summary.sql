-- Per region: clean sales, rounded mean price, lowest and highest price; busiest first.
WITH g AS (
  SELECT region, count(*) AS n, sum(price_zar) AS s, min(price_zar) AS min_price,
         max(price_zar) AS max_price
  FROM property_sales
  WHERE price_zar IS NOT NULL AND sq_meters > 0
  GROUP BY region
)
SELECT region, n AS total_sales,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) AS avg_price,
       min_price, max_price
FROM g
ORDER BY total_sales DESC, region ASC NULLS FIRST

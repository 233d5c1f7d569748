-- Clean, dated sales per region and sale month, with the rounded mean price.
WITH g AS (
  SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n,
         sum(price_zar) AS s
  FROM property_sales
  WHERE price_zar IS NOT NULL AND sq_meters > 0 AND date IS NOT NULL
  GROUP BY ALL
)
SELECT region, month, n AS total_sales,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) AS avg_price
FROM g

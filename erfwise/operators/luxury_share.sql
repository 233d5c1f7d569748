-- Per region: clean sales, sales above 3,000,000 and their percentage, exact and rounded to 1 place.
WITH g AS (
  SELECT region, count(*) AS total_sales,
         count(*) FILTER (WHERE price_zar > 3000000) AS luxury_sales
  FROM property_sales
  WHERE price_zar IS NOT NULL AND sq_meters > 0
  GROUP BY region
)
SELECT region, total_sales, luxury_sales,
       CAST(((2000 * luxury_sales + total_sales) // (2 * total_sales)) / 10.0 AS DECIMAL(26, 1))
         AS luxury_pct
FROM g
ORDER BY luxury_pct DESC, region ASC NULLS FIRST

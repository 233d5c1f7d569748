-- The region report over the latest landed clean version of every sale.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY sale_id
           ORDER BY landed_at DESC, source_file DESC NULLS LAST, price_zar DESC NULLS LAST,
                    sq_meters DESC NULLS LAST, date DESC NULLS LAST, region DESC NULLS LAST,
                    suburb DESC NULLS LAST, property_type DESC NULLS LAST) AS rn
  FROM property_sales
  WHERE price_zar IS NOT NULL AND sq_meters > 0
), g AS (
  SELECT region, count(*) AS n, sum(price_zar) AS s, count(*) FILTER (price_zar > 3000000) AS luxury,
         max(landed_at) AS last_landed_at
  FROM ranked WHERE rn = 1 GROUP BY region
)
SELECT region, n AS total_sales, CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) AS avg_price,
       luxury AS luxury_sales, CAST(((2000 * luxury + n) // (2 * n)) / 10 AS DECIMAL(26, 1)) AS luxury_pct,
       last_landed_at
FROM g

-- Region figures with case and surrounding-space spellings merged (words capitalised).
WITH c AS (
  SELECT *, array_to_string(list_transform(string_split(lower(trim(region, ' ')), ' '),
                                           lambda w: upper(w[1:1]) || w[2:]), ' ') AS canonical
  FROM property_sales
  WHERE price_zar IS NOT NULL AND sq_meters > 0
), g AS (
  SELECT canonical AS region, count(DISTINCT region) AS spellings, count(*) AS n,
         sum(price_zar) AS s, count(*) FILTER (WHERE price_zar > 3000000) AS lux
  FROM c GROUP BY canonical
)
SELECT region, spellings, n AS total_sales,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) AS avg_price,
       CAST(((2000 * lux + n) // (2 * n)) / 10.0 AS DECIMAL(26, 1)) AS luxury_pct
FROM g
ORDER BY total_sales DESC, region ASC NULLS FIRST

-- Load number 6 of the monthly sales history.
WITH months AS (
  SELECT DISTINCT date_trunc('month', landed_at AT TIME ZONE 'UTC') AS m FROM property_sales
), loads AS (
  SELECT CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS snapshot_id,
         m + INTERVAL 1 MONTH AS snapshot_ts
  FROM months
)
SELECT l.snapshot_id, l.snapshot_ts, s.sale_id, s.region, s.price_zar, s.sq_meters, s.landed_at,
       s.price_zar > 3000000 AS is_luxury
FROM loads l
JOIN property_sales s ON (s.landed_at AT TIME ZONE 'UTC') < l.snapshot_ts
WHERE l.snapshot_id = 6 AND s.price_zar IS NOT NULL AND s.sq_meters > 0

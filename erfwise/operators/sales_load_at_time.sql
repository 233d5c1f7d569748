-- The monthly sales load current at 2024-06-15 00:00 UTC.
WITH months AS (
  SELECT DISTINCT date_trunc('month', landed_at AT TIME ZONE 'UTC') AS m FROM property_sales
), loads AS (
  SELECT CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS snapshot_id,
         m + INTERVAL 1 MONTH AS snapshot_ts
  FROM months
), chosen AS (
  SELECT * FROM loads WHERE snapshot_ts <= TIMESTAMP '2024-06-15 00:00:00'
  ORDER BY snapshot_id DESC LIMIT 1
)
SELECT l.snapshot_id, l.snapshot_ts, s.sale_id, s.region, s.price_zar, s.sq_meters, s.landed_at,
       s.price_zar > 3000000 AS is_luxury
FROM chosen l
JOIN property_sales s ON (s.landed_at AT TIME ZONE 'UTC') < l.snapshot_ts
WHERE s.price_zar IS NOT NULL AND s.sq_meters > 0

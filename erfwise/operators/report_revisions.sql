-- For every monthly load, the sales of each month in the latest versions that the load holds.
WITH months AS (
  SELECT DISTINCT date_trunc('month', landed_at AT TIME ZONE 'UTC') AS m FROM property_sales
), loads AS (
  SELECT CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS snapshot_id, m + INTERVAL 1 MONTH AS snapshot_ts
  FROM months
), ranked AS (
  SELECT l.*, s.date, s.price_zar, row_number() OVER (
           PARTITION BY snapshot_id, sale_id
           ORDER BY landed_at DESC, source_file DESC NULLS LAST, price_zar DESC NULLS LAST,
                    sq_meters DESC NULLS LAST, date DESC NULLS LAST, region DESC NULLS LAST,
                    suburb DESC NULLS LAST, property_type DESC NULLS LAST) AS rn
  FROM loads l JOIN property_sales s ON (s.landed_at AT TIME ZONE 'UTC') < l.snapshot_ts
  WHERE price_zar IS NOT NULL AND sq_meters > 0
), totals AS (
  SELECT snapshot_id, snapshot_ts, CAST(date_trunc('month', date) AS DATE) AS month,
         count(*) AS total_sales, avg(price_zar) AS avg_price
  FROM ranked WHERE rn = 1 GROUP BY ALL
)
SELECT t.*, t.total_sales - coalesce(p.total_sales, 0) AS sales_change
FROM totals t LEFT JOIN totals p
  ON p.snapshot_id = t.snapshot_id - 1 AND p.month IS NOT DISTINCT FROM t.month

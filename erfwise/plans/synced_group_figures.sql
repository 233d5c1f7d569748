-- Per exported file and group: rows, sums and characters of text, as both cleaned tables hold them.
WITH leases AS (
  SELECT document_body,
         CASE WHEN contains(lower(document_body), 'defect disclosure')
                   AND (contains(lower(document_body), 'fica') OR contains(lower(document_body), 'verification'))
              THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS compliance_status
  FROM lease_documents)
SELECT 'compliance_report.csv' AS file_name, compliance_status AS group_value, count(*) AS row_count,
       NULL::decimal(38, 0) AS price_total, NULL::bigint AS area_total,
       sum(coalesce(length(document_body), 0))::bigint AS text_chars
FROM leases GROUP BY compliance_status
UNION ALL
SELECT 'market_analytics.csv', region, count(*), sum(price_zar), sum(sq_meters)::bigint,
       sum(coalesce(length(suburb), 0))::bigint
FROM property_sales
WHERE price_zar IS NOT NULL AND sq_meters > 0 GROUP BY region

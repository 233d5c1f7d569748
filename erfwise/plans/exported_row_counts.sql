-- Rows exported per cleaned table: every lease file and every clean sale; empty tables skipped.
SELECT 'compliance_data' AS table_name, count(*) AS row_count FROM lease_documents
HAVING count(*) > 0
UNION ALL
SELECT 'market_data', count(*) FROM property_sales
WHERE price_zar IS NOT NULL AND sq_meters > 0
HAVING count(*) > 0

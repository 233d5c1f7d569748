-- Row count of every input table.
SELECT 'property_sales' AS table_name, count(*) AS row_count FROM property_sales
UNION ALL SELECT 'lease_documents', count(*) FROM lease_documents
UNION ALL SELECT 'log_lines', count(*) FROM log_lines
UNION ALL SELECT 'landing_csv_lines', count(*) FROM landing_csv_lines
UNION ALL SELECT 'lake_files', count(*) FROM lake_files
UNION ALL SELECT 'retention_rules', count(*) FROM retention_rules

-- Lease files landed per UTC month and three-state status.
SELECT CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CASE WHEN document_body IS NULL OR document_body = '' THEN 'ERROR_EMPTY'
            WHEN contains(lower(document_body), 'defect disclosure')
                 AND (contains(lower(document_body), 'fica')
                      OR contains(lower(document_body), 'verification')) THEN 'COMPLIANT'
            ELSE 'NON_COMPLIANT' END AS compliance_status,
       count(*) AS lease_count
FROM lease_documents
GROUP BY 1, 2

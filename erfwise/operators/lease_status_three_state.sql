-- Document-grain status with ERROR_EMPTY for null or empty bodies (substring rule).
SELECT source_file,
       CASE WHEN document_body IS NULL OR document_body = '' THEN 'ERROR_EMPTY'
            WHEN contains(lower(document_body), 'defect disclosure')
                 AND (contains(lower(document_body), 'fica')
                      OR contains(lower(document_body), 'verification')) THEN 'COMPLIANT'
            ELSE 'NON_COMPLIANT' END AS compliance_status
FROM lease_documents

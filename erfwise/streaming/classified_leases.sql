-- Every lease file with its document-grain status (substring rule).
SELECT source_file,
       CASE WHEN contains(lower(document_body), 'defect disclosure')
                 AND (contains(lower(document_body), 'fica')
                      OR contains(lower(document_body), 'verification'))
            THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS compliance_status
FROM lease_documents

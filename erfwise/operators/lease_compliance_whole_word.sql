-- Document-grain status where every term must match as a whole word.
SELECT source_file,
       CASE WHEN regexp_matches(lower(document_body), '(^|[^\pL\pN_])defect disclosure([^\pL\pN_]|$)')
                 AND (regexp_matches(lower(document_body), '(^|[^\pL\pN_])fica([^\pL\pN_]|$)')
                      OR regexp_matches(lower(document_body),
                                        '(^|[^\pL\pN_])verification([^\pL\pN_]|$)'))
            THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS compliance_status
FROM lease_documents

-- Lease files per document-grain status and their exact share of all files (2 places).
WITH s AS (
  SELECT CASE WHEN contains(lower(document_body), 'defect disclosure')
                   AND (contains(lower(document_body), 'fica')
                        OR contains(lower(document_body), 'verification'))
              THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS compliance_status
  FROM lease_documents
), g AS (
  SELECT compliance_status, count(*) AS contract_count FROM s GROUP BY 1
)
SELECT compliance_status, contract_count,
       CAST(((20000 * contract_count + t) // (2 * t)) / 100.0 AS DECIMAL(5, 2)) AS percentage
FROM g, (SELECT sum(contract_count) AS t FROM g)

-- Lease lines per status under the two-term rule ('defect disclosure' and 'fica' on one line).
WITH parts AS (
  SELECT string_split_regex(document_body, '\r\n|\r|\n') AS p,
         regexp_matches(document_body, '(\r\n|\r|\n)$') AS t
  FROM lease_documents
  WHERE document_body IS NOT NULL AND document_body <> ''
), lines AS (
  SELECT unnest(CASE WHEN t THEN p[1:len(p) - 1] ELSE p END) AS line FROM parts
)
SELECT CASE WHEN contains(lower(line), 'defect disclosure') AND contains(lower(line), 'fica')
            THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS compliance_status,
       count(*) AS count
FROM lines
GROUP BY 1

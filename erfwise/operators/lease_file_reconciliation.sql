-- Listed lease files against lease texts read, with an ERROR_EMPTY status for unusable files.
WITH listed AS (
  SELECT path, length FROM lake_files
  WHERE starts_with(path, 'raw/contracts/') AND NOT ends_with(path, '/')
), j AS (
  SELECT coalesce(l.path, d.source_file) AS path, l.path IS NOT NULL AS listed,
         d.source_file IS NOT NULL AS read, l.length, d.document_body AS b
  FROM listed l FULL OUTER JOIN lease_documents d ON l.path = d.source_file
)
SELECT path, listed, read, length,
       CASE WHEN NOT read OR b IS NULL OR b = '' OR length = 0 THEN 'ERROR_EMPTY'
            WHEN contains(lower(b), 'defect disclosure')
                 AND (contains(lower(b), 'fica') OR contains(lower(b), 'verification'))
            THEN 'COMPLIANT' ELSE 'NON_COMPLIANT' END AS status
FROM j

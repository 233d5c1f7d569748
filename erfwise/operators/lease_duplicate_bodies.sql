-- Bodies shared by two or more lease files, with the smallest path, count and all paths.
SELECT min(source_file) AS first_file, count(*) AS copies, list_sort(list(source_file)) AS files
FROM lease_documents
WHERE document_body IS NOT NULL AND document_body <> ''
GROUP BY document_body
HAVING count(*) >= 2

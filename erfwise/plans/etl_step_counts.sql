-- Rows read and written by the batch job: lease lines, then raw and clean sales.
WITH parts AS (
  SELECT string_split_regex(document_body, '\r\n|\r|\n') AS p,
         regexp_matches(document_body, '(\r\n|\r|\n)$') AS t
  FROM lease_documents
  WHERE document_body IS NOT NULL AND document_body <> ''
), lease_lines AS (
  SELECT sum(len(CASE WHEN t THEN p[1:len(p) - 1] ELSE p END)) AS n FROM parts
), sales AS (
  SELECT count(*) AS n_in,
         count(*) FILTER (WHERE price_zar IS NOT NULL AND sq_meters > 0) AS n_out
  FROM property_sales
)
SELECT 'leases' AS step, CAST(coalesce(n, 0) AS BIGINT) AS rows_in,
       CAST(coalesce(n, 0) AS BIGINT) AS rows_out,
       CASE WHEN coalesce(n, 0) > 0 THEN 'WRITTEN' ELSE 'SKIPPED_EMPTY' END AS status
FROM lease_lines
UNION ALL
SELECT 'sales', n_in, CASE WHEN n_out > 0 THEN n_out ELSE 0 END,
       CASE WHEN n_out > 0 THEN 'WRITTEN' ELSE 'SKIPPED_EMPTY' END
FROM sales

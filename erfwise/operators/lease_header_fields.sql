-- Date, landlord, tenant and property from the labelled header lines of each lease.
WITH parts AS (
  SELECT source_file, string_split_regex(document_body, '\r\n|\r|\n') AS p,
         regexp_matches(document_body, '(\r\n|\r|\n)$') AS t, document_body AS b
  FROM lease_documents
), docs AS (
  SELECT source_file,
         CASE WHEN b IS NULL OR b = '' THEN [] WHEN t THEN p[1:len(p) - 1] ELSE p END AS lines
  FROM parts
), raw AS (
  SELECT source_file,
    regexp_replace(list_filter(lines, lambda l: regexp_matches(l, '(?i)^\s*date:'))[1],
                   '(?i)^\s*date:', '') AS d,
    regexp_replace(list_filter(lines, lambda l: regexp_matches(l, '(?i)^\s*landlord:'))[1],
                   '(?i)^\s*landlord:', '') AS ll,
    regexp_replace(list_filter(lines, lambda l: regexp_matches(l, '(?i)^\s*tenant:'))[1],
                   '(?i)^\s*tenant:', '') AS tn,
    regexp_replace(list_filter(lines, lambda l: regexp_matches(l, '(?i)^\s*property:'))[1],
                   '(?i)^\s*property:', '') AS pr
  FROM docs
), trimmed AS (
  SELECT source_file,
    nullif(regexp_replace(d, '^\s+|\s+$', '', 'g'), '') AS lease_date_text,
    nullif(regexp_replace(ll, '^\s+|\s+$', '', 'g'), '') AS landlord,
    nullif(regexp_replace(tn, '^\s+|\s+$', '', 'g'), '') AS tenant,
    nullif(regexp_replace(pr, '^\s+|\s+$', '', 'g'), '') AS property
  FROM raw
)
SELECT source_file, lease_date_text,
       CASE WHEN regexp_matches(lease_date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(lease_date_text, '%Y-%m-%d') AS DATE) END AS lease_date,
       landlord, tenant, property
FROM trimmed

-- Leases that fail the compliance check, one per distinct text, with what they lack and whom to contact.
WITH failing AS (
  SELECT l.source_file, l.landed_at, coalesce(l.document_body, '') AS body, s.compliance_status,
         h.landlord, h.tenant, h.property
  FROM lease_documents l
  JOIN ({three_state}) s USING (source_file)
  JOIN ({header_fields}) h USING (source_file)
  WHERE s.compliance_status <> 'COMPLIANT')
SELECT min(source_file) AS source_file, count(*) AS copies, min(landed_at) AS first_landed_at,
       any_value(compliance_status) AS compliance_status, any_value(landlord) AS landlord,
       any_value(tenant) AS tenant, any_value(property) AS property,
       NOT contains(lower(body), 'defect disclosure') AS lacks_disclosure,
       NOT (contains(lower(body), 'fica') OR contains(lower(body), 'verification')) AS lacks_identity
FROM failing
GROUP BY body, CASE WHEN body = '' THEN source_file END

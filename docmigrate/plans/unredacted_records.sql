WITH redacted AS (SELECT reference, max(createdAt) AS at FROM application_redact WHERE success GROUP BY reference),
records AS (
  SELECT 'application' AS source, reference AS record, reference, data, createdAt FROM (SELECT DISTINCT * FROM application)
  UNION ALL SELECT 'document_log', id::VARCHAR, reference, data, createdAt FROM (SELECT DISTINCT * FROM document_log)
  UNION ALL SELECT 'claim', reference, applicationReference, data, createdAt FROM (SELECT DISTINCT * FROM claim)
  UNION ALL SELECT 'contact_history', id::VARCHAR, applicationReference, data, createdAt FROM (SELECT DISTINCT * FROM contact_history)
  UNION ALL SELECT 'message_log', id::VARCHAR, agreementReference, data, createdAt FROM (SELECT DISTINCT * FROM message_log)
  UNION ALL SELECT 'message_generate', id::VARCHAR, agreementReference, data, createdAt FROM (SELECT DISTINCT * FROM message_generate)
  UNION ALL SELECT 'payment', p.id::VARCHAR, c.applicationReference, p.data, p.createdAt
  FROM (SELECT DISTINCT * FROM payment) p
  JOIN (SELECT DISTINCT reference, applicationReference FROM claim) c ON p.applicationReference = c.reference),
numbered AS (
  SELECT row_number() OVER () AS n, r.*, r.createdAt > d.at AS created_after
  FROM records r JOIN redacted d USING (reference) WHERE json_valid(r.data)),
held AS (
  SELECT n, list_sort(list(DISTINCT t.key)) AS members
  FROM numbered, json_tree(numbered.data::JSON) t
  WHERE t.key IN ('crn', 'sbi', 'name', 'email', 'address', 'orgEmail', 'farmerName', 'commsAddress', 'oldValue', 'newValue')
    AND t.type <> 'NULL' AND NOT (t.type = 'VARCHAR' AND t.value::VARCHAR = '""')
  GROUP BY n)
SELECT source, record, reference, members, created_after FROM numbered JOIN held USING (n)

WITH ok AS (
  SELECT "PartitionKey" AS entity, line_no, trim("ChangedOn") AS t FROM status_event
  WHERE "PartitionKey" IS NOT NULL AND "Status" = 'success'
    AND CASE WHEN json_valid("Payload") THEN json_type("Payload"::JSON) = 'OBJECT' ELSE false END
), happened AS (
  SELECT entity, line_no,
         CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|z|[+-]\d{2}:?\d{2})?$')
              THEN TRY_CAST(
                concat(t, CASE WHEN NOT regexp_matches(t, 'T\d{2}:\d{2}') THEN 'T00:00:00' END,
                       CASE WHEN NOT regexp_matches(t, '(Z|z|T.*[+-]\d{2}:?\d{2})$') THEN '+00:00' END) AS TIMESTAMPTZ) END AS "at"
  FROM ok
), a AS (SELECT DISTINCT * FROM application), c AS (SELECT DISTINCT * FROM claim),
claims AS (SELECT DISTINCT reference AS entity, "applicationReference" AS reference FROM c),
entities AS (SELECT * FROM claims UNION SELECT reference, reference FROM a),
records AS (
  SELECT reference, "createdAt"::TIMESTAMPTZ AS "at", 'application' AS kind, reference AS record FROM a
  UNION ALL SELECT "applicationReference", "createdAt", 'claim', reference FROM c
  UNION ALL SELECT "applicationReference", "createdAt", 'herd', id || '/' || version FROM herd
  UNION ALL SELECT "applicationReference", "createdAt", 'application_update_history', id FROM application_update_history
  UNION ALL SELECT "applicationReference", "createdAt", 'claim_update_history', id FROM claim_update_history
  UNION ALL SELECT "applicationReference", "createdAt", 'contact_history', id FROM contact_history
  UNION ALL SELECT reference, "createdAt", 'application_redact', id FROM application_redact
  UNION ALL SELECT "applicationReference", "createdAt", 'flag', id FROM flag
  UNION ALL SELECT "applicationReference", "deletedAt", 'flag_deleted', id FROM flag WHERE "deletedAt" IS NOT NULL
  UNION ALL SELECT claims.reference, p."createdAt", 'payment', p.id::VARCHAR FROM payment p JOIN claims ON p."applicationReference" = entity
  UNION ALL SELECT "agreementReference", "createdAt", 'message_log', id::VARCHAR FROM message_log
  UNION ALL SELECT reference, "createdAt", 'document_log', id FROM document_log
  UNION ALL SELECT "agreementReference", "createdAt", 'message_generate', id FROM message_generate
  UNION ALL SELECT entities.reference, "at", 'status_event', line_no::VARCHAR FROM happened JOIN entities USING (entity)
)
SELECT reference, row_number() OVER (PARTITION BY reference ORDER BY "at" NULLS LAST, kind, record) AS position, "at", kind, record
FROM records WHERE reference IN (SELECT reference FROM a)

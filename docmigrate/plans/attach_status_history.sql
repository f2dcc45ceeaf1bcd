WITH hist AS (
WITH raw AS (
  SELECT *, CASE WHEN json_valid("Payload") THEN "Payload"::JSON END AS p,
         trim("ChangedOn") AS t
  FROM status_event
), typed AS (
  SELECT line_no AS seq, "PartitionKey" AS reference, "EventId" AS event_id, "EventType" AS event_type,
         "Status" AS status,
         CASE WHEN json_type(p, '$.statusId') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND json_extract(p, '$.statusId')::DOUBLE = floor(json_extract(p, '$.statusId')::DOUBLE)
              THEN json_extract(p, '$.statusId')::DOUBLE::INTEGER END AS status_id,
         json_extract(p, '$.note')::VARCHAR AS note,
         "ChangedBy" AS changed_by,
         CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|z|[+-]\d{2}:?\d{2})?$')
              THEN TRY_CAST(
                CASE WHEN regexp_matches(t, '(Z|z|[+-]\d{2}:?\d{2})$') THEN
                       CASE WHEN regexp_matches(t, 'T\d{2}:\d{2}') THEN t ELSE t || 'T00:00:00' END
                     ELSE (CASE WHEN regexp_matches(t, 'T\d{2}:\d{2}') THEN t ELSE t || 'T00:00:00' END) || '+00:00'
                END AS TIMESTAMPTZ) END AS changed_at,
         CASE WHEN "PartitionKey" IS NULL THEN 'missing_key'
              WHEN "Payload" IS NULL OR trim("Payload") = '' THEN 'missing_payload'
              WHEN p IS NULL THEN 'invalid_json'
              WHEN json_type(p) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM raw
)
, ok AS (SELECT *, CASE status_id WHEN 1 THEN 'AGREED' WHEN 2 THEN 'WITHDRAWN' WHEN 3 THEN 'DATA_INPUTTED' WHEN 4 THEN 'CLAIMED' WHEN 5 THEN 'IN_CHECK' WHEN 6 THEN 'ACCEPTED' WHEN 7 THEN 'NOT_AGREED' WHEN 8 THEN 'PAID' WHEN 9 THEN 'READY_TO_PAY' WHEN 10 THEN 'REJECTED' WHEN 11 THEN 'ON_HOLD' WHEN 12 THEN 'RECOMMENDED_TO_PAY' WHEN 13 THEN 'RECOMMENDED_TO_REJECT' WHEN 14 THEN 'AUTHORISED' WHEN 15 THEN 'SENT_TO_FINANCE' WHEN 16 THEN 'PAYMENT_HELD' END AS status_name FROM typed WHERE reason IS NULL),
entries AS (
  SELECT reference, seq, status = 'success' AS good,
         '{' || concat_ws(',',
             CASE WHEN status_name IS NOT NULL THEN '"status":' || to_json(status_name)::VARCHAR END,
             CASE WHEN note IS NOT NULL THEN '"note":' || note END,
             '"createdBy":' || coalesce(to_json(changed_by)::VARCHAR, 'null'),
             '"createdAt":' || coalesce(to_json(strftime(changed_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'))::VARCHAR, 'null')
         ) || '}' AS entry
  FROM ok)
SELECT reference,
       '[' || coalesce(string_agg(entry, ',' ORDER BY seq) FILTER (WHERE good), '') || ']' AS "statusHistory"
FROM entries GROUP BY reference
), parents AS (
  SELECT 'claims' AS dataset, 0 AS prio, reference, "createdAt" FROM (SELECT DISTINCT * FROM claim)
  UNION ALL SELECT 'applications', 1, reference, "createdAt" FROM (SELECT DISTINCT * FROM application WHERE type = 'EE')
  UNION ALL SELECT 'owapplications', 2, reference, "createdAt" FROM (SELECT DISTINCT * FROM application WHERE type = 'VV')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reference ORDER BY prio, "createdAt" NULLS LAST) AS rn FROM parents
), attached AS (
  SELECT r.dataset, r.reference, r."createdAt",
         CASE WHEN r.rn = 1 AND h."statusHistory" IS NOT NULL THEN h."statusHistory" ELSE '[]' END AS "statusHistory"
  FROM ranked r LEFT JOIN hist h ON h.reference = r.reference
), unmatched AS (
  SELECT h.reference, h."statusHistory" FROM hist h
  WHERE h.reference NOT IN (SELECT reference FROM claim WHERE reference IS NOT NULL)
    AND h.reference NOT IN (SELECT reference FROM application WHERE type IN ('EE', 'VV') AND reference IS NOT NULL)
)
SELECT dataset, reference, "createdAt", "statusHistory" FROM attached

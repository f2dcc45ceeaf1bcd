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
, ok AS (SELECT *, CASE status_id WHEN 1 THEN 'AGREED' WHEN 2 THEN 'WITHDRAWN' WHEN 3 THEN 'DATA_INPUTTED' WHEN 4 THEN 'CLAIMED' WHEN 5 THEN 'IN_CHECK' WHEN 6 THEN 'ACCEPTED' WHEN 7 THEN 'NOT_AGREED' WHEN 8 THEN 'PAID' WHEN 9 THEN 'READY_TO_PAY' WHEN 10 THEN 'REJECTED' WHEN 11 THEN 'ON_HOLD' WHEN 12 THEN 'RECOMMENDED_TO_PAY' WHEN 13 THEN 'RECOMMENDED_TO_REJECT' WHEN 14 THEN 'AUTHORISED' WHEN 15 THEN 'SENT_TO_FINANCE' WHEN 16 THEN 'PAYMENT_HELD' END AS status_name FROM typed WHERE reason IS NULL AND status = 'success')
SELECT reference, count(*)::BIGINT AS events,
       arg_min_null(status_name, seq) AS first_status, arg_max_null(status_name, seq) AS last_status,
       min(changed_at) AS first_at, max(changed_at) AS last_at,
       count(DISTINCT status_name)::BIGINT AS distinct_statuses
FROM ok GROUP BY reference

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
, ok AS (SELECT * FROM typed WHERE reason IS NULL)
SELECT seq, reference, 'unexpected_type' AS rule FROM ok WHERE event_type IS DISTINCT FROM 'status-updated'
UNION ALL SELECT seq, reference, 'not_success' FROM ok WHERE status IS DISTINCT FROM 'success'
UNION ALL SELECT seq, reference, 'note' FROM ok
  WHERE CASE json_type(note::JSON)
          WHEN 'VARCHAR' THEN (note::JSON ->> '$') <> ''
          WHEN 'BOOLEAN' THEN note = 'true'
          WHEN 'BIGINT' THEN note::DOUBLE <> 0
          WHEN 'UBIGINT' THEN note::DOUBLE <> 0
          WHEN 'DOUBLE' THEN note::DOUBLE <> 0
          WHEN 'OBJECT' THEN true
          WHEN 'ARRAY' THEN true
          ELSE false END
UNION ALL SELECT seq, reference, 'invalid_time' FROM ok WHERE changed_at IS NULL

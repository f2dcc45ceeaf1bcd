SELECT "EventId" AS event_id, count(*)::BIGINT AS copies, min(line_no) AS first_seq, max(line_no) AS last_seq,
       count(DISTINCT ("PartitionKey", "EventType", "Status", "Payload", "ChangedBy", "ChangedOn")) = 1 AS identical
FROM status_event WHERE "EventId" IS NOT NULL
GROUP BY 1 HAVING count(*) > 1

WITH m AS (SELECT id, CASE WHEN json_valid(data) THEN data::JSON END AS p FROM message_log)
SELECT id,
       coalesce(json_extract(p, '$.outboundMessage.data.commsAddress') IS NOT NULL, false) AS renamed,
       coalesce(json_extract(p, '$.inboundMessage.customParams.link_to_file.file') IS NOT NULL, false) AS inbound_replaced,
       coalesce(json_extract(p, '$.outboundMessage.data.personalisation.link_to_file.file') IS NOT NULL, false) AS outbound_replaced
FROM m

WITH c AS (SELECT reference, "createdAt", CASE WHEN json_valid(data) THEN data::JSON END AS p FROM (SELECT DISTINCT * FROM claim)),
named AS (
  SELECT reference, "createdAt",
         CASE WHEN json_type(p, '$.herdId') = 'VARCHAR' THEN p ->> '$.herdId' ELSE json_extract(p, '$.herdId')::VARCHAR END AS herd_id,
         CASE WHEN json_type(p, '$.herdVersion') = 'NULL' THEN NULL
              WHEN json_type(p, '$.herdVersion') = 'VARCHAR' THEN p ->> '$.herdVersion'
              ELSE json_extract(p, '$.herdVersion')::VARCHAR END AS herd_version
  FROM c WHERE json_type(p, '$.herdId') IS NOT NULL AND json_type(p, '$.herdId') <> 'NULL')
SELECT reference, "createdAt", herd_id, herd_version,
       herd_id IN (SELECT id FROM herd WHERE id IS NOT NULL) AS id_known
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM herd h WHERE h.id = n.herd_id AND h.version::VARCHAR = n.herd_version)

WITH c AS (SELECT CASE WHEN json_valid(data) THEN data::JSON END AS p FROM (SELECT DISTINCT * FROM claim)),
named AS (
  SELECT CASE WHEN json_type(p, '$.herdId') = 'VARCHAR' THEN p ->> '$.herdId' ELSE json_extract(p, '$.herdId')::VARCHAR END AS id,
         CASE WHEN json_type(p, '$.herdVersion') = 'NULL' THEN NULL
              WHEN json_type(p, '$.herdVersion') = 'VARCHAR' THEN p ->> '$.herdVersion'
              ELSE json_extract(p, '$.herdVersion')::VARCHAR END AS version
  FROM c WHERE json_type(p, '$.herdId') IS NOT NULL AND json_type(p, '$.herdId') <> 'NULL')
SELECT id, version, count(*)::BIGINT AS claims_count FROM named GROUP BY ALL

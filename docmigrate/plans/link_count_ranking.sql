WITH c AS (SELECT applicationReference, CASE WHEN json_valid(data) THEN data::JSON END AS p FROM (SELECT DISTINCT * FROM claim)),
named AS (
  SELECT CASE WHEN json_type(p, '$.herdId') = 'VARCHAR' THEN p ->> '$.herdId' ELSE json_extract(p, '$.herdId')::VARCHAR END AS id,
         CASE WHEN json_type(p, '$.herdVersion') = 'NULL' THEN NULL
              WHEN json_type(p, '$.herdVersion') = 'VARCHAR' THEN p ->> '$.herdVersion'
              ELSE json_extract(p, '$.herdVersion')::VARCHAR END AS version
  FROM c WHERE json_type(p, '$.herdId') IS NOT NULL AND json_type(p, '$.herdId') <> 'NULL'),
rows_of AS (
  SELECT 'claims_per_application' AS report, applicationReference AS id, NULL::VARCHAR AS version FROM c
  UNION ALL SELECT 'claims_per_herd', id, version FROM named
  UNION ALL SELECT 'herds_per_application', applicationReference, NULL FROM herd
  UNION ALL SELECT 'herds_per_species', species, NULL FROM herd),
counts AS (SELECT report, id, version, count(*)::BIGINT AS count FROM rows_of GROUP BY ALL)
SELECT report, row_number() OVER w AS position, id, version, count,
       (sum(count) OVER (w ROWS UNBOUNDED PRECEDING))::BIGINT AS running_total
FROM counts
WINDOW w AS (PARTITION BY report ORDER BY count DESC, id DESC NULLS LAST, version DESC NULLS LAST)

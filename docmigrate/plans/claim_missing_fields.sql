WITH src AS (SELECT CASE WHEN type IS NOT DISTINCT FROM 'E' THEN 'FOLLOW_UP' ELSE 'REVIEW' END AS claim_type, data, CASE WHEN json_valid(data) THEN data::JSON END AS p FROM claim),
paths AS (SELECT unnest(['$.amount','$.vetsName','$.claimType','$.dateOfVisit','$.testResults','$.dateOfTesting','$.laboratoryURN','$.vetRCVSNumber','$.typeOfLivestock','$.reviewTestResults']) AS path),
per_row AS (
  SELECT s.rowid_ AS rid, s.claim_type, s.data IS NOT NULL AS has,
         bool_or(json_extract(s.p, path) IS NULL OR json_type(json_extract(s.p, path)) = 'NULL') AS miss,
         bool_or(json_extract(s.p, path) IS NULL) AS miss_key
  FROM (SELECT row_number() OVER () AS rowid_, * FROM src) s, paths GROUP BY ALL)
SELECT claim_type, count_if(miss)::BIGINT AS missing, count_if(has AND miss_key)::BIGINT AS missing_keys,
       count_if(NOT has)::BIGINT AS data_null, count_if(has)::BIGINT AS data_not_null
FROM per_row GROUP BY claim_type

WITH src AS (SELECT type AS type, data, CASE WHEN json_valid(data) THEN data::JSON END AS p FROM application),
paths AS (SELECT unnest(['$.reference','$.declaration','$.offerStatus','$.confirmCheckDetails','$.organisation.crn','$.organisation.sbi','$.organisation.name','$.organisation.email','$.organisation.address','$.organisation.orgEmail','$.organisation.userType','$.organisation.farmerName']) AS path),
per_row AS (
  SELECT s.rowid_ AS rid, s.type, s.data IS NOT NULL AS has,
         bool_or(json_extract(s.p, path) IS NULL OR json_type(json_extract(s.p, path)) = 'NULL') AS miss,
         bool_or(json_extract(s.p, path) IS NULL) AS miss_key
  FROM (SELECT row_number() OVER () AS rowid_, * FROM src) s, paths GROUP BY ALL)
SELECT type, count_if(miss)::BIGINT AS missing, count_if(has AND miss_key)::BIGINT AS missing_keys,
       count_if(NOT has)::BIGINT AS data_null, count_if(has)::BIGINT AS data_not_null
FROM per_row GROUP BY type

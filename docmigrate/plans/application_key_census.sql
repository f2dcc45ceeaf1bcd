WITH obj AS (SELECT type, data::JSON AS p FROM application WHERE json_valid(data) AND json_type(data::JSON) = 'OBJECT'),
kv AS (SELECT o.type, e.key, e.type AS jt FROM obj o, json_each(o.p) e)
SELECT type, key,
       CASE jt WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
               WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*)::BIGINT AS count
FROM kv WHERE jt <> 'NULL' GROUP BY ALL

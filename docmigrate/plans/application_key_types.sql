WITH obj AS (SELECT data::JSON AS p FROM application WHERE json_valid(data) AND json_type(data::JSON) = 'OBJECT'),
kv AS (SELECT e.key, CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                      WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS jt
       FROM obj o, json_each(o.p) e WHERE e.type <> 'NULL')
SELECT key, count(*)::BIGINT AS non_null, list_sort(list_distinct(list(jt))) AS types FROM kv GROUP BY key

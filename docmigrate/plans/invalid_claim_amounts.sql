WITH c AS (SELECT DISTINCT * FROM claim),
t AS (SELECT reference, "createdAt",
             CASE WHEN json_valid(data) THEN json_type(data::JSON, '$.amount') END AS jt FROM c)
SELECT reference, "createdAt",
       CASE WHEN jt IS NULL THEN 'absent' WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean'
            WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array' WHEN jt = 'NULL' THEN 'null'
            ELSE 'number' END AS amount_type
FROM t WHERE jt IS NULL OR jt NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')

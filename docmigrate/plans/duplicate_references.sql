SELECT 'application' AS dataset, reference, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM application a2 WHERE a2.reference = a.reference))::BIGINT AS distinct_rows
FROM application a GROUP BY reference HAVING count(*) > 1
UNION ALL
SELECT 'claim', reference, count(*)::BIGINT,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM claim c2 WHERE c2.reference = c.reference))::BIGINT
FROM claim c GROUP BY reference HAVING count(*) > 1

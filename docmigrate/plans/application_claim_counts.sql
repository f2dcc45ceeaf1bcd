WITH refs AS (SELECT DISTINCT reference FROM application WHERE type = 'EE'),
     counts AS (SELECT "applicationReference" AS ref, count(*) AS n FROM (SELECT DISTINCT * FROM claim) c GROUP BY 1)
SELECT r.reference, coalesce(c.n, 0)::BIGINT AS claims_count
FROM refs r LEFT JOIN counts c ON c.ref = r.reference

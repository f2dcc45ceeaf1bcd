SELECT "applicationReference" AS reference, count(*)::BIGINT AS claims_count
FROM (SELECT DISTINCT * FROM claim) c GROUP BY 1

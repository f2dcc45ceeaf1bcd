SELECT 'application' AS dataset, reference AS record, "createdAt", "updatedAt",
       ((epoch_us("createdAt") - epoch_us("updatedAt")) // 1000)::BIGINT AS gap_ms
FROM application WHERE "updatedAt" < "createdAt"
UNION ALL
SELECT 'claim', reference, "createdAt", "updatedAt", ((epoch_us("createdAt") - epoch_us("updatedAt")) // 1000)::BIGINT
FROM claim WHERE "updatedAt" < "createdAt"
UNION ALL
SELECT 'payment', id::VARCHAR, "createdAt", "updatedAt", ((epoch_us("createdAt") - epoch_us("updatedAt")) // 1000)::BIGINT
FROM payment WHERE "updatedAt" < "createdAt"
UNION ALL
SELECT 'message_log', id::VARCHAR, "createdAt", "updatedAt", ((epoch_us("createdAt") - epoch_us("updatedAt")) // 1000)::BIGINT
FROM message_log WHERE "updatedAt" < "createdAt"

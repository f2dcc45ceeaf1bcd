WITH r AS (SELECT type, reference, count(*) AS n FROM application GROUP BY ALL)
SELECT a.type,
       count(*)::BIGINT AS total_rows,
       (SELECT count(*) FROM r WHERE r.type IS NOT DISTINCT FROM a.type AND r.n > 1)::BIGINT AS duplicates,
       min("createdAt") AS first_created_application, max("createdAt") AS last_created_application,
       avg(epoch_ms("createdAt"))::DOUBLE AS avg_ts_epoch_created,
       min("updatedAt") AS first_updated_application, max("updatedAt") AS last_updated_application,
       avg(epoch_ms("updatedAt"))::DOUBLE AS avg_ts_epoch_updated,
       min(length(reference))::INTEGER AS min_reference_length,
       avg(length(reference))::DOUBLE AS avg_reference_length,
       max(length(reference))::INTEGER AS max_reference_length,
       count_if("updatedAt" < "createdAt")::BIGINT AS invalid_update_date,
       count_if(claimed)::BIGINT AS claimed,
       count_if("eligiblePiiRedaction")::BIGINT AS eligible_pii_redaction
FROM application a GROUP BY a.type

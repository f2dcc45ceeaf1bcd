SELECT count(*)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT reference FROM claim GROUP BY reference HAVING count(*) > 1))::BIGINT AS duplicates,
       count_if(type IS DISTINCT FROM 'E')::BIGINT AS total_reviews,
       count_if(type = 'E')::BIGINT AS total_follow_ups,
       count_if("statusId" = 5)::BIGINT AS total_in_check,
       count_if("statusId" = 9)::BIGINT AS total_ready_to_pay,
       count_if("statusId" = 8)::BIGINT AS total_paid,
       count_if("statusId" = 10)::BIGINT AS total_rejected,
       count_if("statusId" = 11)::BIGINT AS total_on_hold,
       count_if("statusId" = 12)::BIGINT AS total_recc_pay,
       count_if("statusId" = 13)::BIGINT AS total_recc_reject,
       count_if("statusId" IS NULL OR "statusId" NOT IN (5, 9, 8, 10, 11, 12, 13))::BIGINT AS total_other_statuses,
       min("createdAt") AS first_created_claim, max("createdAt") AS last_created_claim,
       avg(epoch_ms("createdAt"))::DOUBLE AS avg_ts_epoch_created,
       min("updatedAt") AS first_updated_claim, max("updatedAt") AS last_updated_claim,
       avg(epoch_ms("updatedAt"))::DOUBLE AS avg_ts_epoch_updated,
       min(length(reference))::INTEGER AS min_reference_length,
       avg(length(reference))::DOUBLE AS avg_reference_length,
       max(length(reference))::INTEGER AS max_reference_length,
       count_if("updatedAt" < "createdAt")::BIGINT AS invalid_update_date,
       count_if(NOT coalesce(json_valid(data) AND json_type(data::JSON, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))::BIGINT
         AS invalid_claim_amount
FROM claim

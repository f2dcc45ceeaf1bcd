SELECT count(*)::BIGINT AS total_rows,
       count_if(status = 'UNKNOWN')::BIGINT AS unknown_status,
       count_if(status = 'REQUESTED')::BIGINT AS requested_status,
       min("createdAt") AS first_created_doc, max("createdAt") AS last_created_doc,
       avg(epoch_ms("createdAt"))::DOUBLE AS avg_ts_epoch_created,
       min("agreementReference") AS min_agreement_reference, max("agreementReference") AS max_agreement_reference,
       min("claimReference") AS min_claim_reference, max("claimReference") AS max_claim_reference,
       md5(coalesce(string_agg(id::VARCHAR, '|' ORDER BY id), '')) AS all_legacy_field_md5,
       (SELECT coalesce(map_from_entries(list(("templateId", n))), MAP {})
        FROM (SELECT "templateId", count(*)::BIGINT AS n FROM message_log WHERE "templateId" IS NOT NULL GROUP BY 1)) AS counts_by_template
FROM message_log

SELECT count(*)::BIGINT AS total_rows,
       min("createdAt") AS first_created_doc, max("createdAt") AS last_created_doc,
       avg(epoch_ms("createdAt"))::DOUBLE AS avg_ts_epoch_created,
       min("applicationReference") AS min_reference, max("applicationReference") AS max_reference,
       min(frn::VARCHAR) AS min_frn, max(frn::VARCHAR) AS max_frn,
       coalesce(sum("paymentCheckCount"), 0)::BIGINT AS payment_check_totalsum,
       md5(coalesce(string_agg(id::VARCHAR, '|' ORDER BY id), '')) AS all_legacy_field_md5,
       (SELECT coalesce(map_from_entries(list((status, n))), MAP {})
        FROM (SELECT status, count(*)::BIGINT AS n FROM payment WHERE status IS NOT NULL GROUP BY status)) AS counts_by_status
FROM payment

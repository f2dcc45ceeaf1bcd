SELECT id, reference, rank FROM (
  SELECT id, reference,
         row_number() OVER (PARTITION BY reference ORDER BY "createdAt" NULLS LAST, id NULLS LAST)::INTEGER AS rank
  FROM application_redact WHERE reference IS NOT NULL) r
WHERE rank >= 2

SELECT 'application_update_history' AS source, id FROM application_update_history
WHERE "applicationReference" IS NULL
   OR "applicationReference" NOT IN (SELECT reference FROM application WHERE type IN ('EE', 'VV') AND reference IS NOT NULL)
UNION ALL
SELECT 'claim_update_history' AS source, id FROM claim_update_history
WHERE (reference IS NULL OR reference NOT IN (SELECT reference FROM claim WHERE reference IS NOT NULL))
  AND ("applicationReference" IS NULL
       OR "applicationReference" NOT IN (SELECT reference FROM application WHERE type = 'VV' AND reference IS NOT NULL))

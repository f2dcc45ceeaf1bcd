SELECT id, "applicationReference", "deletedBy" IS NOT NULL AS deleted FROM flag
WHERE "applicationReference" IS NULL
   OR "applicationReference" NOT IN (SELECT reference FROM application WHERE type IN ('EE', 'VV') AND reference IS NOT NULL)

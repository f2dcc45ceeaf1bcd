SELECT c.reference, c."applicationReference", c."createdAt"
FROM (SELECT DISTINCT * FROM claim) c
WHERE c."applicationReference" IS NULL
   OR c."applicationReference" NOT IN (SELECT reference FROM application WHERE reference IS NOT NULL)

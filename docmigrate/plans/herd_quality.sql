SELECT count(*)::BIGINT AS herd_flock_count,
       count_if(coalesce("applicationReference", '') = '')::BIGINT AS missing_application_reference,
       count_if(coalesce("herdName", '') = '')::BIGINT AS missing_herd_name,
       count_if(coalesce(cph, '') = '')::BIGINT AS missing_cph,
       count_if(coalesce(species, '') = '')::BIGINT AS missing_species,
       count_if("applicationReference" IS NULL OR "applicationReference" NOT IN
                (SELECT reference FROM application WHERE type IN ('EE', 'VV') AND reference IS NOT NULL))::BIGINT AS orphaned_count
FROM herd

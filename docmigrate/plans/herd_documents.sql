SELECT id, version, "applicationReference", "herdName" AS name, cph, "herdReasons" AS reasons, "isCurrent",
       species, "createdAt", "updatedAt", "createdBy", "updatedBy"
FROM herd

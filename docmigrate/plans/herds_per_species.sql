SELECT species, count(*)::BIGINT AS herd_count FROM herd GROUP BY species

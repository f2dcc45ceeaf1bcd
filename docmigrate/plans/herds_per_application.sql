SELECT "applicationReference" AS reference, count(*)::BIGINT AS herd_count FROM herd GROUP BY 1

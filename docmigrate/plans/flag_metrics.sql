SELECT count(*)::BIGINT AS total_flags,
       count_if("deletedBy" IS NULL)::BIGINT AS active,
       count_if("deletedBy" IS NOT NULL)::BIGINT AS deleted,
       min("createdAt") AS first_created_flag, max("createdAt") AS last_created_flag,
       avg(epoch_ms("createdAt"))::DOUBLE AS avg_ts_epoch_created,
       min("deletedAt") AS first_deleted_flag, max("deletedAt") AS last_deleted_flag,
       avg(epoch_ms("deletedAt"))::DOUBLE AS avg_ts_epoch_deleted,
       (SELECT md5(coalesce(string_agg(piece, '|' ORDER BY id), ''))
        FROM (SELECT id, nullif(concat_ws('|', nullif(note, ''), nullif("deletedNote", '')), '') AS piece FROM flag)
        WHERE piece IS NOT NULL)
         AS all_notes_md5
FROM flag

SELECT id, t.diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat,
       if(s.seq IS NULL, lama_pelatihan, days) AS lama_pelatihan, if(s.seq IS NULL, 'keep', 'update') AS action
FROM stored_sessions t
LEFT JOIN feed_sessions s ON s.diklat_id = t.diklat_id AND s.details IS NOT DISTINCT FROM t.details
UNION ALL
SELECT (SELECT session FROM ids_in_use) + rank, diklat_id, details.*, days, 'insert' FROM new_feed_sessions

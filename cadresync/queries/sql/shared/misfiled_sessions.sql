-- The stored sessions that the feed has only under their course id with zeros added.
SELECT id, t.diklat_id AS stored_diklat_id, s.diklat_id AS candidate_id, s.kursus
FROM stored_sessions t
ANTI JOIN feed_sessions same ON same.diklat_id = t.diklat_id AND same.details IS NOT DISTINCT FROM t.details
JOIN feed_sessions s ON s.details IS NOT DISTINCT FROM t.details
WHERE regexp_full_match(s.diklat_id::VARCHAR, t.diklat_id || '0+')

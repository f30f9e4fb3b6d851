-- The feed's sessions that are not stored, with their rank in key order.
SELECT *, row_number() OVER (
           ORDER BY diklat_id, details.tanggal_mulai NULLS FIRST, details.tanggal_selesai NULLS FIRST,
                    details.tahun NULLS FIRST, details.tempat NULLS FIRST) AS rank
FROM feed_sessions s
ANTI JOIN stored_sessions t ON s.diklat_id = t.diklat_id AND s.details IS NOT DISTINCT FROM t.details

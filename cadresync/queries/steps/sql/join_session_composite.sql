SELECT seq, s.id AS data_diklat_id
FROM attendances a
JOIN diklat c USING (kursus)
JOIN stored_sessions s ON s.diklat_id = c.id AND s.details IS NOT DISTINCT FROM a.details

-- Each training record with every stored session and employee that it matches.
SELECT p.id AS pegawai_id, s.id AS data_diklat_id, keterangan, pulled_at
FROM attendances a
JOIN diklat c USING (kursus)
JOIN stored_sessions s ON s.diklat_id = c.id AND s.details IS NOT DISTINCT FROM a.details
JOIN pegawai p ON p.kode = a.nip

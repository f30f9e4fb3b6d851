SELECT DISTINCT p.id AS pegawai_id, s.id AS data_diklat_id, '2024-01-01' AS last_updated, 'LULUS' AS status,
       keterangan AS sertifikat_kompetensi, kode, masa_kerja, kursus, unnest(s.details)
FROM crawled_attendances a
JOIN synced_courses c USING (kursus)
JOIN synced_sessions s ON s.diklat_id = c.id AND s.details IS NOT DISTINCT FROM a.details
JOIN synced_employees p ON p.kode = a.nip
ANTI JOIN peserta_diklat l
    ON l.pegawai_id = p.id AND l.data_diklat_id = s.id AND l.sertifikat_kompetensi IS NOT DISTINCT FROM keterangan

SELECT DISTINCT pegawai_id, data_diklat_id, instansi_id, diklat_id, tanggal_mulai, lama_pelatihan
FROM peserta_diklat l
JOIN pegawai p ON p.id = pegawai_id
JOIN data_diklat s ON s.id = data_diklat_id
WHERE l.status = 'LULUS'

SELECT s.id, diklat_id, kursus, tanggal_mulai AS mulai, tanggal_selesai AS selesai, tahun, tempat AS lokasi
FROM data_diklat s LEFT JOIN diklat c ON c.id = diklat_id

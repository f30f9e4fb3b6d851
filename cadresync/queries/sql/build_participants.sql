SELECT DISTINCT pegawai_id, data_diklat_id, '2024-01-01' AS last_updated, 'LULUS' AS status,
       keterangan AS sertifikat_kompetensi
FROM resolved_attendances

SELECT * FROM peserta_diklat
UNION ALL
SELECT DISTINCT pegawai_id, data_diklat_id, '2024-01-01', 'LULUS', keterangan FROM resolved_attendances

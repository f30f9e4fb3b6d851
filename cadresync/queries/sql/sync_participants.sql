SELECT *, 'keep' AS action FROM peserta_diklat
UNION ALL
SELECT pegawai_id, data_diklat_id, '2024-01-01', 'LULUS', keterangan, 'insert'
FROM (
    SELECT pegawai_id, data_diklat_id, keterangan FROM resolved_attendances
    EXCEPT
    SELECT pegawai_id, data_diklat_id, sertifikat_kompetensi FROM peserta_diklat
)

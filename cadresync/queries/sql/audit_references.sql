SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM (
    SELECT 'pegawai', 'instansi_id', instansi_id FROM pegawai ANTI JOIN instansi p ON p.id = instansi_id
    UNION ALL
    SELECT 'data_diklat', 'diklat_id', diklat_id FROM data_diklat ANTI JOIN diklat p ON p.id = diklat_id
    UNION ALL
    SELECT 'peserta_diklat', 'pegawai_id', pegawai_id FROM peserta_diklat ANTI JOIN pegawai ON id = pegawai_id
    UNION ALL
    SELECT 'peserta_diklat', 'data_diklat_id', data_diklat_id
    FROM peserta_diklat ANTI JOIN data_diklat ON id = data_diklat_id
) AS dangling(table_name, column_name, missing_id)
GROUP BY ALL

SELECT table_name, unnest(ids) AS id, list_min(ids) AS first_id, len(ids) AS copies
FROM (
    SELECT 'instansi', list(id) FROM instansi WHERE kode IS NOT NULL GROUP BY kode
    UNION ALL
    SELECT 'pegawai', list(id) FROM pegawai WHERE kode IS NOT NULL GROUP BY kode
    UNION ALL
    SELECT 'diklat', list(id) FROM diklat WHERE kursus IS NOT NULL GROUP BY kursus
    UNION ALL
    SELECT 'data_diklat', list(id) FROM stored_sessions WHERE diklat_id IS NOT NULL GROUP BY diklat_id, details
) AS keyed(table_name, ids)
WHERE len(ids) > 1

WITH employees AS (
    SELECT id, min(id) OVER (PARTITION BY kode) AS survivor FROM pegawai WHERE kode IS NOT NULL
), courses AS (
    SELECT id, min(id) OVER (PARTITION BY kursus) AS survivor FROM diklat WHERE kursus IS NOT NULL
), sessions AS (
    SELECT s.id, min(s.id) OVER (PARTITION BY coalesce(c.survivor, diklat_id), details) AS survivor
    FROM stored_sessions s LEFT JOIN courses c ON c.id = diklat_id
    WHERE diklat_id IS NOT NULL
)
SELECT coalesce(e.survivor, pegawai_id) AS pegawai_id, coalesce(s.survivor, data_diklat_id) AS data_diklat_id,
       max(last_updated) AS last_updated, status, sertifikat_kompetensi, count(*) AS merged_rows
FROM peserta_diklat LEFT JOIN employees e ON e.id = pegawai_id LEFT JOIN sessions s ON s.id = data_diklat_id
GROUP BY 1, 2, status, sertifikat_kompetensi

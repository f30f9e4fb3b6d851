WITH years AS (
    SELECT s.diklat_id, year(s.tanggal_mulai)::INTEGER AS start_year, kursus, count(DISTINCT s.id) AS sessions,
           count(pegawai_id) AS passes, count(DISTINCT pegawai_id) AS trainees
    FROM data_diklat s JOIN diklat c ON c.id = s.diklat_id LEFT JOIN passes ON data_diklat_id = s.id
    WHERE s.tanggal_mulai IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, y.passes - coalesce(p.passes, 0) AS passes_change
FROM years y LEFT JOIN years p ON p.diklat_id = y.diklat_id AND p.start_year = y.start_year - 1

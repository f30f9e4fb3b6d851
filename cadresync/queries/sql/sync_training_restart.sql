WITH new_links AS (
    SELECT DISTINCT course, s.id AS session, s.details, p.id AS employee, keterangan
    FROM loaded_feed_sessions s
    JOIN attendances a ON a.kursus = course.kursus AND a.details IS NOT DISTINCT FROM s.details
    JOIN pegawai p ON p.kode = a.nip
    ANTI JOIN peserta_diklat
        ON pegawai_id = p.id AND data_diklat_id = s.id AND sertifikat_kompetensi IS NOT DISTINCT FROM keterangan
), links AS (
    SELECT course.kursus FROM new_links
    UNION ALL
    SELECT course.kursus FROM loaded_feed_sessions JOIN peserta_diklat ON data_diklat_id = id
)
SELECT kursus, course_rows, session_rows, coalesce(participants, 0) AS participant_rows
FROM (
    SELECT course.kursus, count(DISTINCT course) AS course_rows, count(details) AS session_rows
    FROM loaded_feed_sessions
    GROUP BY ALL
)
LEFT JOIN (SELECT kursus, count(*) AS participants FROM links GROUP BY ALL) USING (kursus)
WHERE kursus IS NOT NULL

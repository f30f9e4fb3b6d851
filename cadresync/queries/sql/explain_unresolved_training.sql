SELECT * FROM (
    SELECT seq, nip, kursus,
           CASE WHEN kursus IS NULL THEN 'no_course'
                WHEN NOT EXISTS (SELECT 1 FROM diklat c WHERE c.kursus = a.kursus) THEN 'unknown_course'
                WHEN NOT EXISTS (
                    SELECT 1 FROM stored_sessions s JOIN diklat c ON c.id = s.diklat_id
                    WHERE c.kursus = a.kursus AND s.details IS NOT DISTINCT FROM a.details
                ) THEN 'unknown_session'
                WHEN nip IS NULL THEN 'no_employee'
                WHEN NOT EXISTS (SELECT 1 FROM pegawai WHERE kode = nip) THEN 'unknown_employee' END AS reason
    FROM attendances a
)
WHERE reason IS NOT NULL

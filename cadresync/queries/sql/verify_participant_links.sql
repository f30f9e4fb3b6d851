WITH source AS (
    SELECT p.id AS pegawai_id, s.id AS data_diklat_id, list(DISTINCT [keterangan]) AS remarks,
           count(DISTINCT keterangan) AS certificates
    FROM crawled_attendances a
    JOIN diklat c USING (kursus)
    JOIN stored_sessions s ON s.diklat_id = c.id AND s.details IS NOT DISTINCT FROM a.details
    JOIN pegawai p ON p.kode = a.nip
    GROUP BY ALL
), answered AS (
    SELECT id FROM pegawai JOIN training_requests ON nip = kode SEMI JOIN crawled_requests USING (response_id)
    WHERE outcome = 'found'
)
SELECT pegawai_id, data_diklat_id, sertifikat_kompetensi, stored_rows,
       CASE WHEN NOT EXISTS (SELECT 1 FROM pegawai WHERE id = pegawai_id)
              OR NOT EXISTS (SELECT 1 FROM data_diklat WHERE id = data_diklat_id) THEN 'broken'
            WHEN list_contains(remarks, [sertifikat_kompetensi]) THEN 'confirmed'
            WHEN remarks IS NOT NULL THEN 'other_certificate'
            WHEN pegawai_id IN (SELECT id FROM answered) THEN 'unmatched'
            ELSE 'unverified' END AS verdict,
       coalesce(certificates, 0) AS source_certificates
FROM (SELECT pegawai_id, data_diklat_id, sertifikat_kompetensi, count(*) AS stored_rows FROM peserta_diklat GROUP BY ALL)
LEFT JOIN source USING (pegawai_id, data_diklat_id)

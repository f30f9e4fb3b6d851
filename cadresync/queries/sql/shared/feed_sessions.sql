-- The distinct sessions of stored courses in the training feed.
SELECT id AS diklat_id, kursus, details, min(seq) AS seq,
       floor(epoch(details.tanggal_selesai - details.tanggal_mulai) / 86400)::BIGINT AS days
FROM attendances JOIN diklat USING (kursus)
GROUP BY id, kursus, details

-- The distinct sessions in the training feed, by the name of their course.
SELECT DISTINCT kursus, details, floor(epoch(details.tanggal_selesai - details.tanggal_mulai) / 86400)::BIGINT AS days
FROM attendances
WHERE kursus IS NOT NULL

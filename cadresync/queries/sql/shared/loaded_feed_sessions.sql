-- Every course with its sessions after the training feed is loaded. New rows have no id here.
WITH courses AS (
    SELECT * FROM diklat
    UNION ALL
    SELECT DISTINCT NULL, kursus, 'API' FROM attendances ANTI JOIN diklat USING (kursus) WHERE kursus IS NOT NULL
), attended AS (
    SELECT DISTINCT c AS course, details FROM courses c JOIN attendances USING (kursus)
), stored AS (
    SELECT c AS course, s.id, details, lama_pelatihan FROM courses c LEFT JOIN stored_sessions s ON diklat_id = c.id
)
SELECT coalesce(s.course, a.course) AS course, s.id, coalesce(s.details, a.details) AS details,
       if(a.course IS NULL, lama_pelatihan,
          floor(epoch(a.details.tanggal_selesai - a.details.tanggal_mulai) / 86400)::BIGINT) AS days
FROM stored s
FULL JOIN attended a ON a.course IS NOT DISTINCT FROM s.course AND a.details IS NOT DISTINCT FROM s.details

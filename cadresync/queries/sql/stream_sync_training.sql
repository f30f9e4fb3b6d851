-- New ids depend on the batches, so the id and the course id are left out.
SELECT kursus, c.id IS NULL AS new_course, unnest(a.details), days AS lama_pelatihan
FROM (SELECT DISTINCT kursus, details, days FROM logged_attendances) a
LEFT JOIN diklat c USING (kursus)
ANTI JOIN stored_sessions s ON s.diklat_id = c.id AND s.details IS NOT DISTINCT FROM a.details

-- The session table after the crawled records are loaded.
WITH source AS (
    SELECT DISTINCT id AS diklat_id, details, days FROM crawled_attendances JOIN synced_courses USING (kursus)
)
SELECT coalesce(t.id, (SELECT session FROM ids_in_use) + row_number() OVER new_rows) AS id,
       coalesce(t.diklat_id, s.diklat_id) AS diklat_id,
       coalesce(t.details, s.details) AS details,
       CASE WHEN t.id IS NULL THEN 'insert' WHEN s.diklat_id IS NULL THEN 'keep' ELSE 'update' END AS action,
       if(s.diklat_id IS NULL, t.lama_pelatihan, days) AS lama_pelatihan
FROM stored_sessions t FULL JOIN source s ON s.diklat_id = t.diklat_id AND s.details IS NOT DISTINCT FROM t.details
WINDOW new_rows AS (
    PARTITION BY t.id
    ORDER BY s.diklat_id, s.details.tanggal_mulai NULLS FIRST, s.details.tanggal_selesai NULLS FIRST,
             s.details.tahun NULLS FIRST, s.details.tempat NULLS FIRST
)

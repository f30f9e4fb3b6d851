WITH judged AS (
    SELECT *, struct_update(details, tahun := try_cast(details.tahun AS INTEGER)) AS typed,
           CASE WHEN length(kursus) > 255 THEN 'kursus'
                WHEN NOT regexp_full_match(details.tahun, '[0-9]{1,9}') THEN 'tahun'
                WHEN length(details.tempat) > 100 THEN 'tempat' END AS refused_column
    FROM (FROM named_feed_sessions UNION ALL BY NAME FROM stored_sessions)
), courses AS (
    SELECT id, kursus FROM diklat WHERE coalesce(length(kursus), 0) <= 255
    UNION ALL
    SELECT (SELECT course FROM ids_in_use) + row_number() OVER (ORDER BY kursus), kursus
    FROM (SELECT kursus FROM judged WHERE length(kursus) <= 255 EXCEPT SELECT kursus FROM diklat)
), source AS (
    SELECT DISTINCT c.id AS diklat_id, typed AS details, days
    FROM judged JOIN courses c USING (kursus)
    WHERE refused_column IS NULL
), kept AS (
    SELECT id, diklat_id, typed AS details, lama_pelatihan FROM judged WHERE id IS NOT NULL AND refused_column IS NULL
), written AS (
    SELECT coalesce(t.id, (SELECT session FROM ids_in_use) + row_number() OVER new_rows) AS id,
           coalesce(t.diklat_id, s.diklat_id) AS diklat_id, coalesce(t.details, s.details) AS details,
           if(s.diklat_id IS NULL, t.lama_pelatihan, days) AS lama_pelatihan,
           CASE WHEN t.id IS NULL THEN 'insert' WHEN s.diklat_id IS NULL THEN 'keep' ELSE 'update' END AS action
    FROM kept t FULL JOIN source s ON s.diklat_id = t.diklat_id AND s.details IS NOT DISTINCT FROM t.details
    WINDOW new_rows AS (
        PARTITION BY t.id
        ORDER BY s.diklat_id, s.details.tanggal_mulai NULLS FIRST, s.details.tanggal_selesai NULLS FIRST,
                 s.details.tahun NULLS FIRST, s.details.tempat NULLS FIRST
    )
)
SELECT w.id, diklat_id, kursus, details.tanggal_mulai, details.tanggal_selesai, details.tahun::VARCHAR AS tahun,
       details.tempat, lama_pelatihan, action, NULL AS refused_column
FROM written w LEFT JOIN courses c ON c.id = diklat_id
UNION ALL
SELECT NULL, NULL, kursus, details.*, days, 'reject', refused_column
FROM judged
WHERE id IS NULL AND refused_column IS NOT NULL

WITH last_sessions AS (
    SELECT * FROM feed_sessions QUALIFY seq = max(seq) OVER (PARTITION BY diklat_id)
)
SELECT *, 'keep' AS action FROM data_diklat ANTI JOIN last_sessions USING (diklat_id)
UNION ALL
SELECT id, diklat_id, details.*, days, 'update' FROM data_diklat JOIN last_sessions USING (diklat_id)
UNION ALL
SELECT (SELECT session FROM ids_in_use) + row_number() OVER (
           ORDER BY diklat_id, details.tanggal_mulai NULLS FIRST, details.tanggal_selesai NULLS FIRST,
                    details.tahun NULLS FIRST, details.tempat NULLS FIRST),
       diklat_id, details.*, days, 'insert'
FROM feed_sessions ANTI JOIN data_diklat USING (diklat_id)

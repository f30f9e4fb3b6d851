SELECT id, coalesce(course, diklat_id) AS diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat, lama_pelatihan,
       if(course IS NULL, 'keep', 'update') AS action
FROM data_diklat
LEFT JOIN (SELECT id, min(candidate_id) AS course FROM misfiled_sessions GROUP BY id HAVING count(*) = 1) USING (id)

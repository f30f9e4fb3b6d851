SELECT p.id AS pegawai_id, kode,
       coalesce(list(data_diklat_id ORDER BY tanggal_mulai NULLS FIRST, data_diklat_id)
                FILTER (data_diklat_id IS NOT NULL), []) AS session_ids,
       count(DISTINCT diklat_id) AS courses,
       coalesce(sum(lama_pelatihan) FILTER (lama_pelatihan > 0), 0)::BIGINT AS total_days,
       last(kursus ORDER BY tanggal_mulai NULLS FIRST, data_diklat_id) AS latest_course
FROM pegawai p LEFT JOIN passes s ON s.pegawai_id = p.id LEFT JOIN diklat c ON c.id = diklat_id
GROUP BY p.id, kode

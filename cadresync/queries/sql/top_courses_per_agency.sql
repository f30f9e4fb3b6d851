SELECT instansi_id,
       (row_number() OVER (PARTITION BY instansi_id ORDER BY trainees DESC, diklat_id))::INTEGER AS place,
       diklat_id, kursus, trainees, employees - trainees AS lacking
FROM (SELECT instansi_id, diklat_id, count(DISTINCT pegawai_id) AS trainees FROM passes GROUP BY ALL)
JOIN (SELECT instansi_id, count(*) AS employees FROM pegawai GROUP BY ALL) USING (instansi_id)
JOIN diklat ON id = diklat_id
QUALIFY place <= 3

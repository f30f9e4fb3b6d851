-- The highest id of each table that a row has or refers to.
SELECT (SELECT coalesce(max(id), 0) FROM (SELECT id FROM pegawai UNION SELECT pegawai_id FROM peserta_diklat)) AS employee,
       (SELECT coalesce(max(id), 0) FROM (SELECT id FROM diklat UNION SELECT diklat_id FROM data_diklat)) AS course,
       (SELECT coalesce(max(id), 0) FROM (SELECT id FROM data_diklat UNION SELECT data_diklat_id FROM peserta_diklat)) AS session

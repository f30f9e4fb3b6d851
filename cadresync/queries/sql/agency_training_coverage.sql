SELECT i.id AS instansi_id, i.kode, count(DISTINCT p.id) AS employees, count(DISTINCT pegawai_id) AS trained,
       count(pegawai_id) AS passes, trained / nullif(employees, 0) AS coverage
FROM pegawai p
LEFT JOIN passes ON pegawai_id = p.id AND year(tanggal_mulai) BETWEEN 2021 AND 2023
FULL JOIN instansi i ON i.id = p.instansi_id
GROUP BY i.id, i.kode

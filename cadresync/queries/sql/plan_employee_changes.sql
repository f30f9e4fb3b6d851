SELECT nip AS kode, id AS pegawai_id, if(id IS NULL, 'insert', 'update') AS action,
       CASE WHEN id IS NOT NULL THEN concat_ws(',',
           if(p.nama IS DISTINCT FROM r.nama, 'nama', NULL),
           if(p.tanggal_lahir IS DISTINCT FROM r.tanggal_lahir, 'tanggal_lahir', NULL),
           if(p.golongan IS DISTINCT FROM r.golongan, 'golongan', NULL),
           if(p.instansi_id IS DISTINCT FROM a.instansi_id, 'instansi_id', NULL)) END AS changed
FROM last_arrivals r
LEFT JOIN newest_agencies a USING (kode_kantor)
LEFT JOIN pegawai p ON p.kode = nip

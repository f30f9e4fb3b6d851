SELECT id, column_name, old_value, new_value
FROM pegawai a JOIN upserted_employees b USING (id),
     LATERAL (VALUES ('nama', a.nama, b.nama),
                     ('tanggal_lahir', a.tanggal_lahir, b.tanggal_lahir),
                     ('golongan', a.golongan, b.golongan),
                     ('instansi_id', a.instansi_id::VARCHAR, b.instansi_id::VARCHAR),
                     ('masa_kerja', a.masa_kerja::VARCHAR, b.masa_kerja::VARCHAR),
                     ('status', a.status, b.status)) AS cells(column_name, old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value

SELECT id, last_updated AS stored_last_updated, '2024-01-01' AS last_updated FROM pegawai

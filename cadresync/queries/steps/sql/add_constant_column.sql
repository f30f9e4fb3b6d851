SELECT id, status AS stored_status, 'ASN' AS status FROM pegawai

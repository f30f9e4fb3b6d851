SELECT seq, nip, kode_kantor, id AS instansi_id FROM employee_feed JOIN instansi ON kode::VARCHAR = kode_kantor

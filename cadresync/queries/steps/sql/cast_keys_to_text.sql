SELECT kode::VARCHAR AS kode_kantor, id AS instansi_id FROM instansi

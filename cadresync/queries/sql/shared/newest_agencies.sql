SELECT kode::VARCHAR AS kode_kantor, max(id) AS instansi_id FROM instansi GROUP BY kode

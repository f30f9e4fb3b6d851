SELECT response_id, kode_kantor FROM logged_offices

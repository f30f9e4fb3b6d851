SELECT p.id,
       ('https://hr.invalid/training?kode_kantor=' || i.kode || '&nip=' || url_encode(p.kode))
           .replace('%20', '+').replace('%2A', '*').replace('~', '%7E') AS url
FROM pegawai p LEFT JOIN instansi i ON i.id = instansi_id

SELECT id, kode, r.nama, r.tanggal_lahir, r.golongan, instansi_id, masa_kerja, status,
       '2024-01-01' AS last_updated, true AS updated
FROM pegawai JOIN last_arrivals r ON nip = kode
UNION ALL
SELECT *, false FROM pegawai ANTI JOIN last_arrivals ON nip = kode

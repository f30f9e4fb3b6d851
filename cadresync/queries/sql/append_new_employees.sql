SELECT *, 'keep' AS action FROM pegawai
UNION ALL
SELECT (SELECT employee FROM ids_in_use) + row_number() OVER (ORDER BY nip),
       nip, nama, tanggal_lahir, golongan, NULL, NULL, 'ASN', '2024-01-01', 'insert'
FROM last_arrivals ANTI JOIN pegawai ON nip = kode

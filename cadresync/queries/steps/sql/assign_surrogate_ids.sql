SELECT nip AS kode, (SELECT employee FROM ids_in_use) + row_number() OVER (ORDER BY nip) AS id
FROM last_arrivals ANTI JOIN pegawai p ON p.kode = nip

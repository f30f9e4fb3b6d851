SELECT nip AS kode, nama, tanggal_lahir, golongan FROM last_arrivals ANTI JOIN pegawai p ON p.kode = nip

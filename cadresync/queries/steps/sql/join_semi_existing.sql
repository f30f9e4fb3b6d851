SELECT nip AS kode, nama, tanggal_lahir, golongan FROM last_arrivals SEMI JOIN pegawai p ON p.kode = nip

SELECT seq, nip, id AS pegawai_id FROM attendances JOIN pegawai ON kode = nip

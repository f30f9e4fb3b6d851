SELECT id, lama_pelatihan, floor(epoch(tanggal_selesai - tanggal_mulai) / 86400)::BIGINT AS days FROM data_diklat

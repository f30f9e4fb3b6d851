SELECT DISTINCT nip, kursus, mulai, selesai, tahun, lama, lokasi, keterangan FROM training_records

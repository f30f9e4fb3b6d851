-- The training feed in the terms of the stored tables.
SELECT seq, pulled_at, nip, ltrim(kursus, '0123456789') AS kursus, keterangan,
       {'tanggal_mulai': a.moment, 'tanggal_selesai': b.moment, 'tahun': tahun, 'tempat': lokasi} AS details
FROM training_records
LEFT JOIN feed_dates a ON a.text = mulai
LEFT JOIN feed_dates b ON b.text = selesai

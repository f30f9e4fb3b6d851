SELECT seq, nip, kursus, mulai, selesai, tahun, lama, lokasi, keterangan
FROM training_records
WHERE seq IN (
    SELECT min(seq) FROM training_feed
    GROUP BY nip, kursus, mulai, selesai, tahun, lama, lokasi, keterangan, kelompok, sektor
)

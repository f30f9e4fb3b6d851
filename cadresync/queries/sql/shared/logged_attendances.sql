-- The named entries of all training responses in the terms of the stored tables.
SELECT response_id, nip, ltrim(kursus, '0123456789') AS kursus, keterangan,
       {'tanggal_mulai': a.moment, 'tanggal_selesai': b.moment, 'tahun': tahun, 'tempat': lokasi} AS details,
       floor(epoch(b.moment - a.moment) / 86400)::BIGINT AS days
FROM (
    SELECT response_id,
           if(regexp_matches(COLUMNS(* EXCLUDE (response_id, record_pos)), '[^\t-\r\x{85}\p{Z}]'),
              COLUMNS(* EXCLUDE (response_id, record_pos)), NULL)
    FROM training_entries
)
LEFT JOIN response_dates a ON a.text = mulai
LEFT JOIN response_dates b ON b.text = selesai
WHERE kursus IS NOT NULL

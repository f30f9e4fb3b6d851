SELECT response_id, record_pos,
       entry ->> 'nip' AS nip, entry ->> 'kursus' AS kursus, entry ->> 'mulai' AS mulai,
       entry ->> 'selesai' AS selesai, entry ->> 'tahun' AS tahun, entry ->> 'lama' AS lama,
       entry ->> 'lokasi' AS lokasi, entry ->> 'keterangan' AS keterangan,
       entry ->> 'kelompok' AS kelompok, entry ->> 'sektor' AS sektor
FROM (
    SELECT response_id, (generate_subscripts(entries, 1) - 1)::INTEGER AS record_pos, unnest(entries) AS entry
    FROM json_responses
    WHERE source = 'training'
)

WITH day_first AS (
    SELECT day, unnest([strftime(day, '%d-%m-%Y'), strftime(day, '%d/%m/%Y')]) AS text
    FROM generate_series(TIMESTAMP '1677-09-22', TIMESTAMP '2262-04-11', INTERVAL 1 DAY) AS days(day)
), readings AS (
    SELECT text, moment, false AS recovered FROM feed_dates UNION ALL SELECT text, day, true FROM day_first
)
SELECT seq, a.moment AS tanggal_mulai, b.moment AS tanggal_selesai,
       floor(epoch(b.moment - a.moment) / 86400)::BIGINT AS lama_pelatihan,
       coalesce(a.recovered OR b.recovered, false) AS recovered
FROM training_feed LEFT JOIN readings a ON a.text = mulai LEFT JOIN readings b ON b.text = selesai

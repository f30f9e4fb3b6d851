SELECT seq, tahun,
       CASE WHEN NOT regexp_matches(tahun, '[^\t-\r\x{85}\p{Z}]') OR lower(tahun) = 'nan' THEN NULL
            WHEN regexp_full_match(tahun, '\d+\.0+') THEN split_part(tahun, '.', 1)
            ELSE tahun END AS year_key,
       year_key IS DISTINCT FROM tahun AS repaired
FROM training_feed

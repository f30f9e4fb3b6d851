SELECT seq, nullif(TRY_CAST(tahun AS DOUBLE), 'NaN') AS year FROM training_feed

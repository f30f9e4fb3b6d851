SELECT * EXCLUDE (seq, pulled_at), min(seq) AS seq FROM training_feed GROUP BY ALL

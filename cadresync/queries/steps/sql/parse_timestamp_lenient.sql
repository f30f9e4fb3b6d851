SELECT seq, mulai, moment AS tanggal_mulai FROM training_feed LEFT JOIN feed_dates ON text = mulai

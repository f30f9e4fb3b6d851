SELECT seq, f.kursus, a.kursus AS name FROM training_feed f JOIN attendances a USING (seq)

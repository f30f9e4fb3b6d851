SELECT seq, kursus, details.* FROM attendances

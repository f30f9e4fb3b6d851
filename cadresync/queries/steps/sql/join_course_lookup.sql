SELECT seq, kursus, id AS diklat_id FROM attendances JOIN diklat USING (kursus)

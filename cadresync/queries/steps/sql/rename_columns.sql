SELECT seq, nip, kursus, details.*, keterangan AS sertifikat_kompetensi FROM attendances

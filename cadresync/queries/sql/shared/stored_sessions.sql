-- The stored sessions, with the columns in which null matches null as one value.
SELECT *, struct_pack(tanggal_mulai, tanggal_selesai, tahun, tempat) AS details FROM data_diklat

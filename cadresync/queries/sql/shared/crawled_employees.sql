SELECT unit_seq, office_pos, record_pos AS employee_pos, a.* EXCLUDE (asked_kode_kantor, record_pos)
FROM crawled_offices o JOIN employee_answers a ON asked_kode_kantor = o.kode_kantor

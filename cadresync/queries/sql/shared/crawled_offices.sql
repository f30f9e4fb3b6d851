SELECT unit_seq, record_pos AS office_pos, a.* EXCLUDE (asked_kode_unit, record_pos)
FROM unit_list u JOIN office_answers a ON asked_kode_unit = u.kode_unit

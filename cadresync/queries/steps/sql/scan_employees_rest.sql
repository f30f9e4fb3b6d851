SELECT * FROM employee_answers WHERE asked_kode_kantor IN (SELECT kode::VARCHAR FROM instansi)

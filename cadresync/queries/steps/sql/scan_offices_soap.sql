SELECT * FROM office_answers WHERE asked_kode_unit IN (SELECT kode_unit FROM employee_feed)

-- Each employee record with the reason why the employee table refuses it, if it does.
SELECT seq, nip, nama, tanggal_lahir, golongan,
       CASE WHEN nip IS NULL OR NOT regexp_full_match(nip, '\d{1,18}') THEN 'bad_kode'
            WHEN nama IS NULL THEN 'no_name'
            WHEN length(nama) > 100 THEN 'long_name' END AS reason
FROM employee_records

WITH fields AS (
    SELECT unnest(json_keys(entry)) AS name FROM employee_entries
    EXCEPT
    SELECT unnest(['unit', 'kode_unit', 'kode_unit_lama', 'kantor', 'kode_kantor', 'kode_kantor_lama',
                   'jabatan_struktural', 'tmt_jabatan_struktural', 'jabatan_fungsional',
                   'tmt_jabatan_fungsional', 'tmt_cpns', 'tmt_pns'])
)
SELECT response_id, employee_pos, if(name = 'nip', 'kode', name) AS field,
       if(regexp_matches(entry ->> name, '[^\t-\r\x{85}\p{Z}]'), entry ->> name, NULL) AS value
FROM (SELECT *, unnest((SELECT list(name) FROM fields)) AS name FROM employee_entries)

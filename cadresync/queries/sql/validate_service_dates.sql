SELECT seq, f.nip, f.tmt_cpns,
       if(regexp_full_match(f.tmt_cpns, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'), 'value', 'format') AS reason
FROM employee_feed f JOIN employee_records USING (seq)
WHERE bad_start

SELECT seq, f.tmt_cpns, started FROM employee_feed f JOIN employee_records USING (seq) WHERE NOT bad_start

SELECT * EXCLUDE (pull_date, started, bad_start) FROM employee_records

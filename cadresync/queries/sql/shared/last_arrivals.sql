-- Each employee's last record to arrive.
SELECT * FROM employee_records
WHERE nip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nip ORDER BY seq DESC) = 1

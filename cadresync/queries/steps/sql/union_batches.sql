SELECT * FROM employee_feed UNION ALL BY NAME SELECT * FROM logged_employees

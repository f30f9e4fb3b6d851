SELECT * FROM logged_employees

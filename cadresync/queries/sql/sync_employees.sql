SELECT * FROM synced_employees

SELECT * FROM crawled_employees

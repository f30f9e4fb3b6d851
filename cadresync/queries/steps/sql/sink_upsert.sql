SELECT * FROM upserted_employees

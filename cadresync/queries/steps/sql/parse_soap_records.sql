SELECT * FROM logged_offices

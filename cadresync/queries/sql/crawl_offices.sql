SELECT * FROM crawled_offices

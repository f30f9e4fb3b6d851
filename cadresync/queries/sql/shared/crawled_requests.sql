-- Each path of the crawl that ends in an answered training request.
SELECT unit_seq, office_pos, employee_pos, response_id
FROM crawled_employees JOIN training_requests USING (kode_kantor, nip)
WHERE NOT transient

SELECT t.seq AS training_seq, e.seq AS employee_seq, t.nip, e.kode_kantor
FROM training_feed t
LEFT JOIN (SELECT * FROM employee_feed WHERE regexp_matches(nip, '[^\t-\r\x{85}\p{Z}]')) e
    ON e.nip = t.nip AND t.pulled_at BETWEEN e.pulled_at AND e.pulled_at + INTERVAL 24 HOUR

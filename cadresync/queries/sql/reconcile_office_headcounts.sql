WITH listed AS (
    SELECT DISTINCT kode_kantor, nip, true AS in_source
    FROM employee_records
    WHERE pull_date = (SELECT max(pull_date) FROM employee_records)
), stored AS (
    SELECT DISTINCT i.kode::VARCHAR AS kode_kantor, p.kode AS nip, true AS in_table
    FROM pegawai p JOIN instansi i ON i.id = instansi_id
)
SELECT kode_kantor, (SELECT count(*) FROM instansi WHERE kode::VARCHAR = kode_kantor) AS agencies,
       count(*) FILTER (in_source AND in_table) AS in_both,
       count(*) FILTER (in_table IS NULL) AS only_source,
       count(*) FILTER (in_source IS NULL) AS only_stored
FROM (SELECT * FROM listed FULL JOIN stored USING (kode_kantor, nip))
WHERE kode_kantor IS NOT NULL AND nip IS NOT NULL
GROUP BY kode_kantor

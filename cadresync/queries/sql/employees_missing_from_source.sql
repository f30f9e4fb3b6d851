WITH pulls AS (
    SELECT DISTINCT pull_date FROM employee_records
), seen AS (
    SELECT id, kode, instansi_id, max(pull_date) AS last_seen
    FROM pegawai LEFT JOIN employee_records ON nip = kode
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM pulls WHERE pull_date > last_seen OR last_seen IS NULL) AS pulls_missed
FROM seen
WHERE last_seen IS NULL OR last_seen < (SELECT max(pull_date) FROM pulls)

SELECT seq, nip AS kode, nama, tanggal_lahir, golongan, i.id AS instansi_id,
       coalesce(trunc(epoch(TIMESTAMP '2024-01-01' - started) / 31556952), 0)::BIGINT AS masa_kerja,
       'ASN' AS status, '2024-01-01' AS last_updated
FROM employee_records LEFT JOIN instansi i ON i.kode::VARCHAR = kode_kantor
WHERE NOT bad_start

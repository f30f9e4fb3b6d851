WITH source AS (
    SELECT nip AS kode, nama, tanggal_lahir, golongan, instansi_id,
           coalesce(trunc(epoch(pull_date::TIMESTAMP - started) / 31556952), 0)::BIGINT AS masa_kerja,
           'ASN' AS status, pull_date::VARCHAR AS last_updated,
           count(DISTINCT pull_date) OVER (PARTITION BY nip) AS runs,
           min(pull_date) OVER (PARTITION BY nip) AS first_pull
    FROM employee_records LEFT JOIN newest_agencies USING (kode_kantor)
    WHERE nip IS NOT NULL AND NOT bad_start
    QUALIFY row_number() OVER (PARTITION BY nip ORDER BY pull_date DESC, seq DESC) = 1
)
SELECT id, source.* EXCLUDE (first_pull) FROM pegawai JOIN source USING (kode)
UNION ALL
SELECT *, 0 FROM pegawai ANTI JOIN source USING (kode)
UNION ALL
SELECT (SELECT employee FROM ids_in_use) + row_number() OVER (ORDER BY first_pull, kode), * EXCLUDE (first_pull)
FROM source ANTI JOIN pegawai USING (kode)

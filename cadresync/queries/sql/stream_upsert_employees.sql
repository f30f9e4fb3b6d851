-- Which new employee gets which id depends on the batches, so the id is left out.
WITH source AS (
    SELECT nip AS kode, nama, tanggal_lahir, golongan, instansi_id,
           coalesce(trunc(epoch(TIMESTAMP '2024-01-01' - started) / 31556952), 0)::BIGINT AS masa_kerja,
           'ASN' AS status, '2024-01-01' AS last_updated, seq AS source_seq
    FROM employee_records LEFT JOIN newest_agencies USING (kode_kantor)
    WHERE nip IS NOT NULL AND NOT bad_start
    QUALIFY row_number() OVER (PARTITION BY nip ORDER BY pulled_at DESC, seq DESC) = 1
)
SELECT source.* FROM source LEFT JOIN pegawai USING (kode)
UNION ALL
SELECT * EXCLUDE (id), NULL FROM pegawai ANTI JOIN source USING (kode)

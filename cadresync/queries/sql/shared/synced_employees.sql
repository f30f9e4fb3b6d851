-- The employee table after the crawled records are loaded.
WITH source AS (
    SELECT nip AS kode, nama, tanggal_lahir, golongan, instansi_id,
           coalesce(trunc(epoch(TIMESTAMP '2024-01-01' - started) / 31556952), 0)::BIGINT AS masa_kerja,
           'ASN' AS status, '2024-01-01' AS last_updated
    FROM usable_crawled_employees LEFT JOIN newest_agencies USING (kode_kantor)
    QUALIFY row_number() OVER (PARTITION BY nip ORDER BY unit_seq DESC, office_pos DESC, employee_pos DESC) = 1
)
SELECT id, source.*, 'update' AS action FROM pegawai JOIN source USING (kode)
UNION ALL
SELECT *, 'keep' FROM pegawai ANTI JOIN source USING (kode)
UNION ALL
SELECT (SELECT employee FROM ids_in_use) + row_number() OVER (ORDER BY kode), *, 'insert'
FROM source ANTI JOIN pegawai USING (kode)

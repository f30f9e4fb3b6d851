WITH accepted AS (
    SELECT nip AS kode, arg_max(struct_pack(nama, tanggal_lahir, golongan), seq) AS person
    FROM checked_changes
    WHERE reason IS NULL
    GROUP BY nip
)
SELECT id, kode, person.*, 'update' AS action, NULL AS reason FROM pegawai JOIN accepted USING (kode)
UNION ALL
SELECT id, kode, nama, tanggal_lahir, golongan, 'keep', NULL FROM pegawai ANTI JOIN accepted USING (kode)
UNION ALL
SELECT (SELECT employee FROM ids_in_use) + row_number() OVER (ORDER BY kode), kode, person.*, 'insert', NULL
FROM accepted ANTI JOIN pegawai USING (kode)
UNION ALL
SELECT NULL, nip, nama, tanggal_lahir, golongan, 'reject', reason FROM checked_changes WHERE reason IS NOT NULL

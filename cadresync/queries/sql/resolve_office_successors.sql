WITH RECURSIVE steps AS (
    SELECT kode_kantor_lama, kode_kantor AS successor
    FROM employee_records
    WHERE kode_kantor_lama <> kode_kantor
    GROUP BY kode_kantor_lama, kode_kantor
    QUALIFY row_number() OVER (PARTITION BY kode_kantor_lama ORDER BY count(*) DESC, kode_kantor) = 1
), walks AS (
    SELECT kode_kantor_lama AS origin, successor AS reached, [kode_kantor_lama] AS visited FROM steps
    UNION ALL
    SELECT origin, successor, list_append(visited, reached)
    FROM walks JOIN steps ON kode_kantor_lama = reached
    WHERE NOT list_contains(visited, reached)
), ends AS (
    SELECT * FROM walks ANTI JOIN steps ON kode_kantor_lama = reached
)
SELECT steps.*, reached AS final_code, len(visited)::INTEGER AS hops, reached IS NULL AS in_loop, instansi_id
FROM steps LEFT JOIN ends ON origin = kode_kantor_lama LEFT JOIN newest_agencies ON kode_kantor = reached

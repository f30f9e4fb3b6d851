SELECT 'offices' AS source, u.kode_unit, count(*) AS paths,
       (u.kode_unit IN (SELECT kode_unit FROM office_responses))::INTEGER AS attempts,
       (SELECT count(*) FROM office_answers WHERE asked_kode_unit = u.kode_unit) AS record_count,
       NULL AS kode_kantor, NULL AS nip
FROM unit_list u
WHERE u.kode_unit IS NOT NULL
GROUP BY u.kode_unit
UNION ALL
SELECT 'employees', NULL, count(*), (o.kode_kantor IN (SELECT kode_kantor FROM employee_responses))::INTEGER,
       (SELECT count(*) FROM employee_answers WHERE asked_kode_kantor = o.kode_kantor), o.kode_kantor, NULL
FROM crawled_offices o
WHERE o.kode_kantor IS NOT NULL
GROUP BY o.kode_kantor
UNION ALL
SELECT 'training', NULL, count(*), coalesce(max(attempts), 0), max(if(NOT transient, len(entries), 0)),
       kode_kantor, nip
FROM crawled_employees LEFT JOIN training_requests USING (kode_kantor, nip)
WHERE kode_kantor IS NOT NULL AND nip IS NOT NULL
GROUP BY kode_kantor, nip

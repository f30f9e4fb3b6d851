SELECT CASE grouping(kode_unit, kode_kantor) WHEN 0 THEN 'office' WHEN 1 THEN 'unit' ELSE 'all' END AS level,
       kode_unit, kode_kantor, count(*) AS employees, count(*) - count(service) AS unknown_service,
       count(*) FILTER (service >= 30) AS long_service, avg(service) AS mean_service
FROM (
    SELECT kode_unit, kode_kantor, trunc(epoch(TIMESTAMP '2024-01-01' - started) / 31556952) AS service
    FROM employee_records
    WHERE nip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nip ORDER BY pulled_at DESC, seq DESC) = 1
)
GROUP BY ROLLUP (kode_unit, kode_kantor)

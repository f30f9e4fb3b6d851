WITH levels AS (
    SELECT 'offices' AS stage, (SELECT count(kode_unit) FROM unit_list) AS requests,
           count(DISTINCT unit_seq) AS answered, count(*) AS records
    FROM crawled_offices
    UNION ALL
    SELECT 'employees', (SELECT count(kode_kantor) FROM crawled_offices),
           count(DISTINCT (unit_seq, office_pos)), count(*)
    FROM crawled_employees
    UNION ALL
    SELECT 'training', (SELECT count(kode_kantor || nip) FROM crawled_employees),
           count(DISTINCT (unit_seq, office_pos, employee_pos)), count(*)
    FROM crawled_requests JOIN training_entries USING (response_id)
), actions AS (
    SELECT unnest(['insert', 'update', 'keep']) AS action
)
SELECT stage, unnest(['requests', 'empty', 'records']) AS outcome,
       unnest([requests, requests - answered, records]) AS n
FROM levels
UNION ALL
SELECT 'pegawai', 'quarantined', count(*) - (SELECT count(*) FROM usable_crawled_employees) FROM crawled_employees
UNION ALL
SELECT 'pegawai', action, count(id) FROM actions LEFT JOIN synced_employees USING (action) GROUP BY action
UNION ALL
SELECT 'diklat', 'keep', count(*) FROM diklat
UNION ALL
SELECT 'diklat', 'insert', count(*) FROM synced_courses ANTI JOIN diklat USING (id)
UNION ALL
SELECT 'data_diklat', action, count(id) FROM actions LEFT JOIN synced_sessions USING (action) GROUP BY action

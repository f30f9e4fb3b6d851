WITH encoded AS (
    SELECT url_encode(COLUMNS(['kode_kantor', 'nip'])).replace('%20', '+').replace('%2A', '*').replace('~', '%7E')
    FROM employee_records
), calls AS (
    SELECT 'https://hr.invalid/employees?kode_kantor=' || kode_kantor AS url, 'employees' AS service FROM encoded
    UNION ALL
    SELECT 'https://hr.invalid/training?kode_kantor=' || kode_kantor || '&nip=' || nip, 'training' FROM encoded
)
SELECT url, service, count(*) AS records FROM calls WHERE url IS NOT NULL GROUP BY ALL

SELECT *, 'keep' AS action FROM diklat
UNION ALL
SELECT (SELECT course FROM ids_in_use) + row_number() OVER (ORDER BY kursus), kursus, 'API', 'insert'
FROM (SELECT kursus FROM logged_attendances EXCEPT SELECT kursus FROM diklat)

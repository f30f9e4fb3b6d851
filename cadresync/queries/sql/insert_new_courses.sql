SELECT *, 'keep' AS action FROM diklat
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM diklat) + row_number() OVER (ORDER BY kursus), kursus, 'API', 'insert'
FROM (SELECT kursus FROM attendances WHERE kursus IS NOT NULL EXCEPT SELECT kursus FROM diklat)

-- The course table after the crawled records are loaded.
SELECT * FROM diklat
UNION ALL
SELECT (SELECT course FROM ids_in_use) + row_number() OVER (ORDER BY kursus), kursus, 'API'
FROM (SELECT kursus FROM crawled_attendances EXCEPT SELECT kursus FROM diklat)

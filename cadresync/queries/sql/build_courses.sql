SELECT DISTINCT kursus, 'API' AS sumber_data FROM attendances WHERE kursus IS NOT NULL

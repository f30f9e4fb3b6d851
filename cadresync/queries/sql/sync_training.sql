SELECT s.id, diklat_id, kursus, sumber_data, details.*, lama_pelatihan, action
FROM synced_sessions s LEFT JOIN synced_courses c ON c.id = diklat_id

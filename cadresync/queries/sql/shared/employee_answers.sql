SELECT asked_kode_kantor, e.* EXCLUDE (response_id)
FROM (SELECT kode_kantor AS asked_kode_kantor, min(response_id) AS response_id FROM employee_responses GROUP BY ALL)
JOIN logged_employees e USING (response_id)

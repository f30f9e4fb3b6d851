SELECT asked_kode_unit, o.* EXCLUDE (response_id)
FROM (SELECT kode_unit AS asked_kode_unit, min(response_id) AS response_id FROM office_responses GROUP BY ALL)
JOIN logged_offices o USING (response_id)

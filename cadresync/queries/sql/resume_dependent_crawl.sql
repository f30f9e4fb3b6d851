WITH tries AS (
    SELECT 'offices' AS source, [kode_unit] AS asked, response_id, http_status,
           response_id IN (SELECT response_id FROM logged_offices) AS yields
    FROM office_responses
    UNION ALL
    SELECT source, if(source = 'training', [kode_kantor, nip], [kode_kantor]), response_id, http_status,
           source = 'employees' AND len(entries) > 0
    FROM json_responses
), answers AS (
    SELECT source, asked, min(response_id) AS response_id,
           ((min(try) - 1) // if(source = 'training', 4, 1) + 1)::INTEGER AS run
    FROM (SELECT *, row_number() OVER (PARTITION BY source, asked ORDER BY response_id) AS try FROM tries)
    WHERE yields OR http_status NOT IN (429, 500, 502, 503, 504)
    GROUP BY source, asked
)
SELECT unit_seq, o.record_pos AS office_pos, e.record_pos AS employee_pos, t.* EXCLUDE (response_id), t.response_id,
       greatest(a.run, b.run, c.run) AS run
FROM unit_list u
JOIN answers a ON a.source = 'offices' AND a.asked = [u.kode_unit]
JOIN logged_offices o ON o.response_id = a.response_id
JOIN answers b ON b.source = 'employees' AND b.asked = [o.kode_kantor]
JOIN logged_employees e ON e.response_id = b.response_id
JOIN answers c ON c.source = 'training' AND c.asked = [e.kode_kantor, e.nip]
JOIN training_entries t ON t.response_id = c.response_id

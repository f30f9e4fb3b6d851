SELECT response_id, (generate_subscripts(entries, 1) - 1)::INTEGER AS employee_pos, unnest(entries) AS entry
FROM json_responses
WHERE source = 'employees'

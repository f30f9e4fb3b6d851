SELECT response_id, kode_kantor, http_status FROM json_responses WHERE source = 'employees' AND outcome = 'found'

SELECT response_id, http_status, outcome, len(entries) AS record_count FROM json_responses WHERE source = 'training'

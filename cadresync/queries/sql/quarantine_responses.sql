SELECT source, response_id, concat_ws('/', kode_kantor, nip) AS request_key, http_status, outcome AS reason
FROM json_responses
WHERE outcome <> 'found'
UNION ALL
SELECT 'offices', response_id, kode_unit, http_status, outcome FROM soap_responses WHERE outcome <> 'found'

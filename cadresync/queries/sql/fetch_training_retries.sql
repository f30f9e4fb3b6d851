SELECT kode_kantor, nip, attempts, response_id, http_status,
       CASE WHEN transient THEN 'exhausted' WHEN outcome = 'no_body' THEN 'malformed' ELSE outcome END AS outcome,
       len(entries) * (NOT transient)::INTEGER AS records
FROM training_requests

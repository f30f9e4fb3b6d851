SELECT kode_kantor, nip,
       if(NOT transient AND fetched_at < TIMESTAMP '2023-12-31 12:00:00', 1, 2) AS run,
       if(transient, NULL, response_id) AS response_id,
       if(transient, 0, len(entries)) AS records
FROM training_requests

-- The responses of both REST services with their outcome and the entries of their list.
WITH logged AS (
    SELECT 'employees' AS source, * FROM employee_responses
    UNION ALL BY NAME
    SELECT 'training' AS source, * FROM training_responses
), documents AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM logged
)
SELECT source, response_id, kode_kantor, nip, fetched_at, http_status,
       CASE WHEN body IS NULL OR NOT regexp_matches(body, '[^\t-\r\x{85}\p{Z}]') THEN 'no_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (document ->> '$.status.statusCode') = '1' THEN 'found'
            ELSE 'not_found' END AS outcome,
       CASE WHEN outcome <> 'found' THEN []
            WHEN source = 'employees' THEN json_extract(document, '$.dataPegawaiPerKantor[*]')
            ELSE json_extract(document, '$.diklatPerPegawaiPerKantor[*]') END AS entries,
       coalesce(http_status IN (429, 500, 502, 503, 504), true) AS transient
FROM documents

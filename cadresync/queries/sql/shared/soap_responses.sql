-- The office responses with their outcome. Patterns stand in for an XML parser, which SQL lacks.
SELECT *,
       CASE WHEN body IS NULL OR NOT regexp_matches(body, '[^\t-\r\x{85}\p{Z}]') THEN 'no_body'
            WHEN NOT regexp_matches(body, '</(\w+:)?Envelope>\s*$') THEN 'malformed'
            WHEN regexp_matches(body, '<(\w+:)?Fault\b') THEN 'fault'
            ELSE 'found' END AS outcome
FROM office_responses

SELECT key AS field, count(*) AS present, (SELECT count(*) FROM employee_entries) - count(*) AS absent,
       count(*) FILTER (type <> 'NULL') AS non_null,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
       count(DISTINCT response_id) AS responses
FROM employee_entries, json_each(entry)
WHERE json_type(entry) = 'OBJECT'
GROUP BY key

-- Each training key with the try on which the retry policy stops.
SELECT *
FROM (
    SELECT *, row_number() OVER (PARTITION BY kode_kantor, nip ORDER BY response_id)::INTEGER AS attempts
    FROM json_responses
    WHERE source = 'training'
)
WHERE attempts <= 4
WINDOW key AS (PARTITION BY kode_kantor, nip)
QUALIFY attempts = coalesce(min(attempts) FILTER (NOT transient) OVER key, max(attempts) OVER key)

SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (transient) AS retryable,
       count(*) FILTER (outcome = 'found') AS found, sum(len(entries))::BIGINT AS records,
       retryable / responses AS failure_rate
FROM json_responses
WHERE source = 'training'
GROUP BY window_start

SELECT source, outcome, count(*) AS n FROM json_responses GROUP BY ALL
UNION ALL
SELECT 'offices', outcome, count(*) FROM soap_responses GROUP BY ALL

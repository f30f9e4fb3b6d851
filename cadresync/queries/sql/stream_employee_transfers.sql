SELECT nip, pull_date, lag(pull_date) OVER by_day AS previous_date, lag(to_kantor) OVER by_day AS from_kantor,
       to_kantor
FROM (
    SELECT nip, pull_date, arg_max(kode_kantor, seq) AS to_kantor
    FROM employee_records
    WHERE nip IS NOT NULL AND kode_kantor IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY nip ORDER BY pull_date)
QUALIFY from_kantor <> to_kantor

WITH daily AS (
    SELECT * FROM employee_records
    WHERE nip IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY nip, pull_date)
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY nip ORDER BY pull_date)
              - row_number() OVER (PARTITION BY nip, kode_kantor, golongan ORDER BY pull_date) AS stretch
    FROM daily
), periods AS (
    SELECT nip, kode_kantor, golongan, stretch, min(pull_date) AS valid_from, count(*) AS pulls
    FROM stretches
    GROUP BY ALL
)
SELECT nip, (row_number() OVER in_order)::INTEGER AS version, kode_kantor, golongan, valid_from,
       lead(valid_from) OVER in_order AS valid_to, pulls
FROM periods
WINDOW in_order AS (PARTITION BY nip ORDER BY valid_from)

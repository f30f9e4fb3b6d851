WITH cells AS (
    SELECT 'employee_feed' AS table_name, *
    FROM employee_feed UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (seq, pulled_at))))
    UNION ALL
    SELECT 'training_feed', *
    FROM training_feed UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (seq, pulled_at))))
), counted AS (
    SELECT table_name, pulled_at::DATE AS pull_date, column_name, raw,
           regexp_matches(raw, '[^\t-\r\x{85}\p{Z}]') AS filled, count(*) AS n
    FROM cells
    GROUP BY ALL
)
SELECT table_name, pull_date, column_name, sum(n)::BIGINT AS n_rows,
       sum(if(raw IS NULL, n, 0))::BIGINT AS "nulls", sum(if(NOT filled, n, 0))::BIGINT AS blanks,
       count(*) FILTER (filled) AS distinct_values, (max(length(raw)) FILTER (filled))::INTEGER AS max_length,
       first(raw ORDER BY n DESC, raw) FILTER (filled) AS top_value, max(if(filled, n, 0)) AS top_count
FROM counted
GROUP BY ALL

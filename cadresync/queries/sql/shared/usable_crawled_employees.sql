SELECT c.*, d.moment AS started
FROM (
    SELECT unit_seq, office_pos, employee_pos,
           if(regexp_matches(COLUMNS(* EXCLUDE (unit_seq, office_pos, employee_pos)), '[^\t-\r\x{85}\p{Z}]'),
              COLUMNS(* EXCLUDE (unit_seq, office_pos, employee_pos)), NULL)
    FROM crawled_employees
) c
LEFT JOIN response_dates d ON d.text = tmt_cpns
WHERE nip IS NOT NULL AND (tmt_cpns IS NULL OR started IS NOT NULL)

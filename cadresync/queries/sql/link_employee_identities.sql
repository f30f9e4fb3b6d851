WITH RECURSIVE people AS (
    SELECT id, kode, tanggal_lahir,
           translate(nama, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM (
        SELECT id, if(regexp_matches(COLUMNS(['kode', 'nama', 'tanggal_lahir']), '[^\t-\r\x{85}\p{Z}]'),
                      COLUMNS(['kode', 'nama', 'tanggal_lahir']), NULL)
        FROM pegawai
    )
), hubs AS (
    SELECT id, min(id) OVER (PARTITION BY kode) AS hub FROM people WHERE kode IS NOT NULL
    UNION
    SELECT id, min(id) OVER (PARTITION BY name, tanggal_lahir) FROM people WHERE name || tanggal_lahir IS NOT NULL
), links AS (
    SELECT id AS a, hub AS b FROM hubs UNION SELECT hub, id FROM hubs
), lowest(id, person_id) USING KEY (id) AS (
    SELECT id, id FROM people
    UNION ALL
    SELECT b, min(changed.person_id)
    FROM lowest changed JOIN links ON a = changed.id JOIN recurring.lowest known ON known.id = b
    WHERE changed.person_id < known.person_id
    GROUP BY b
)
SELECT id, person_id, count(*) OVER person AS person_rows, count(DISTINCT kode) OVER person AS numbers
FROM lowest JOIN people USING (id)
WINDOW person AS (PARTITION BY person_id)

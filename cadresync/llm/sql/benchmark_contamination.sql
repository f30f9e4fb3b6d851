WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 10)],
                        (SELECT list(DISTINCT least(len(words), 10)) FROM worded WHERE is_item))) AS size
    FROM worded
), windows AS MATERIALIZED (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[p:p + size - 1], ' ') FOR p IN range(1, len(words) - size + 2)]) AS passage
    FROM sized
    WHERE size > 0
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d JOIN windows i USING (passage)
    WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.id IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item

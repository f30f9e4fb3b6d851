WITH lists AS (
    SELECT response_id, regexp_extract_all(body, '(?s)<return/>|<return>.*?</return>') AS offices
    FROM soap_responses
    WHERE outcome = 'found'
), children AS (
    SELECT response_id, (place - 1)::INTEGER AS record_pos,
           [regexp_extract(office, '(?s)<' || name || '>(.*?)</' || name || '>', 1)
            FOR name IN ['kode_unit', 'nama_kantor', 'kode_kantor']] AS raw,
           [if(text LIKE '<![CDATA[%', text[10:-4],
               text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                   .replace('&apos;', '''').replace('&amp;', '&'))
            FOR text IN raw] AS texts
    FROM lists, unnest(offices) WITH ORDINALITY AS listed(office, place)
)
SELECT response_id, record_pos, nullif(texts[1], '') AS kode_unit, nullif(texts[2], '') AS nama_kantor,
       nullif(texts[3], '') AS kode_kantor
FROM children

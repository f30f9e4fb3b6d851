-- Each valid date text of the feeds with its meaning. A text is valid if printing gives it back.
SELECT text, TRY_CAST(text AS TIMESTAMP) AS moment
FROM (SELECT tmt_cpns AS text FROM employee_feed
      UNION SELECT unnest([mulai, selesai]) FROM training_feed)
WHERE text IN (strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y-%m-%d %H:%M:%S'))
  AND moment::DATE BETWEEN '1677-09-22' AND '2262-04-11'

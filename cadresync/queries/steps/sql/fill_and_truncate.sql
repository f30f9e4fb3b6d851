SELECT seq, tmt_cpns, coalesce(trunc(epoch(TIMESTAMP '2024-01-01' - moment) / 31556952), 0)::BIGINT AS masa_kerja
FROM employee_feed LEFT JOIN feed_dates ON text = tmt_cpns

SELECT seq, tmt_cpns, epoch(TIMESTAMP '2024-01-01' - moment) / 31556952 AS service
FROM employee_feed LEFT JOIN feed_dates ON text = tmt_cpns

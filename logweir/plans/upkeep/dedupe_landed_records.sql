SELECT *, count(*) AS copies FROM log_records GROUP BY ALL HAVING copies > 1

SELECT list_position(['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'], day_of_week) AS position,
       day_of_week, endpoint, count(*) AS count
FROM log_records
WHERE position IS NOT NULL
GROUP BY day_of_week, endpoint
QUALIFY row_number() OVER (PARTITION BY day_of_week ORDER BY count(*) DESC, endpoint) = 1

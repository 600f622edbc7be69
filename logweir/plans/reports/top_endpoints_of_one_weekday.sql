SELECT day_of_week, endpoint, count(*) AS count
FROM log_records
WHERE day_of_week = 'Sun'
GROUP BY ALL
ORDER BY count DESC, endpoint
LIMIT 10

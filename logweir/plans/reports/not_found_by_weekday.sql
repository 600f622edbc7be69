SELECT day_of_week, count(*) AS count FROM log_records WHERE status = 404 GROUP BY ALL

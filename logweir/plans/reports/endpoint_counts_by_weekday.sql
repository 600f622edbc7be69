SELECT day_of_week, endpoint, count(*) AS count,
       row_number() OVER (PARTITION BY day_of_week ORDER BY count(*) DESC, endpoint) AS rank
FROM log_records
GROUP BY day_of_week, endpoint

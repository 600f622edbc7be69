SELECT day_of_week,
       (row_number() OVER (PARTITION BY day_of_week ORDER BY count(*) DESC, endpoint))::INTEGER
           AS rank,
       endpoint, count(*) AS count, count(DISTINCT nullif(host, '')) AS hosts,
       count(*) / sum(count(*)) OVER (PARTITION BY day_of_week) AS weekday_share
FROM log_records
WHERE status = 404
GROUP BY day_of_week, endpoint
QUALIFY rank <= 10

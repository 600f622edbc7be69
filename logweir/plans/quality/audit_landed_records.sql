SELECT log_date, count(*) AS records,
       count(*) FILTER (day_of_week <> strftime(log_date, '%a')) AS wrong_weekday,
       count(*) FILTER (host = '') AS no_host,
       count(*) FILTER (endpoint = '') AS no_request,
       count(*) FILTER (status IS NULL) AS no_status,
       count(*) FILTER (status NOT BETWEEN 100 AND 599) AS unknown_status,
       count(*) FILTER (status = 200 AND content_size IS NULL) AS unsized_success,
       count(*) FILTER (day_of_week = strftime(log_date, '%a') AND host <> '' AND endpoint <> ''
                        AND status BETWEEN 100 AND 599
                        AND (status <> 200 OR content_size IS NOT NULL)) / count(*) AS sound_share
FROM (SELECT *, {{real_date}} AS log_date FROM log_records)
GROUP BY log_date

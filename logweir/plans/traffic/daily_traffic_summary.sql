SELECT log_date, count(*) AS requests,
       count(DISTINCT nullif(host, '')) AS hosts, count(DISTINCT nullif(endpoint, '')) AS endpoints,
       sum(coalesce(content_size, 0))::BIGINT AS total_bytes,
       count(*) FILTER (status = 404) AS not_found,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       sum(count(*)) OVER (ORDER BY log_date RANGE INTERVAL 6 DAY PRECEDING) / 7 AS avg_requests_7d
FROM {{timed_records}}
GROUP BY log_date

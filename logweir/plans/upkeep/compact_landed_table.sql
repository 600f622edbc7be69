SELECT {{real_date}} AS log_date, count(*) AS records,
       sum(coalesce(content_size, 0))::BIGINT AS total_bytes,
       min(log_time) AS first_time, max(log_time) AS last_time
FROM log_records
GROUP BY ALL

SELECT day_of_week, http_method, status_class, count(*) AS requests,
       sum(coalesce(content_size, 0))::BIGINT AS total_bytes,
       count(DISTINCT nullif(host, '')) AS hosts
FROM (SELECT *, {{status_class}} AS status_class FROM log_records)
GROUP BY CUBE (day_of_week, http_method, status_class)
HAVING requests > 0

SELECT date_trunc('hour', real_time) AS hour_start, {{status_class}} AS status_class,
       count(*) AS requests, sum(coalesce(content_size, 0))::BIGINT AS total_bytes
FROM {{message_records}}
GROUP BY ALL

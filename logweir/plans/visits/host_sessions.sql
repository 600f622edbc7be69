WITH requests AS (SELECT * FROM {{timed_records}} WHERE host <> '')
SELECT host, session_no, min(real_time) AS start_time, max(real_time) AS end_time,
       count(*) AS requests, count(DISTINCT endpoint) AS endpoints,
       count(*) FILTER (status = 404) AS not_found,
       sum(coalesce(content_size, 0))::BIGINT AS total_bytes
FROM {{numbered_sessions}}
GROUP BY ALL

WITH lines AS (
    SELECT unnest(string_split(decode(msg_value), ' || ')) AS line
    FROM (SELECT DISTINCT topic, msg_value FROM log_messages))
SELECT host, log_time, http_method, endpoint, protocol, status, content_size, day_of_week
FROM {{parsed_lines}}
WHERE real_time IS NOT NULL

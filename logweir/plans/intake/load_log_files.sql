WITH lines AS {{file_lines}}
SELECT host, log_time, http_method, endpoint, protocol, status, content_size, day_of_week
FROM {{parsed_lines}}
WHERE real_time IS NOT NULL

WITH lines AS {{file_lines}}
SELECT file_id, byte_offset,
       host, log_time, http_method, endpoint, protocol, status, content_size, day_of_week
FROM {{parsed_lines}}

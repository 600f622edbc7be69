WITH lines AS (SELECT * FROM log_lines)
SELECT file_id, byte_offset, log_time,
       (epoch(max(real_time) OVER (PARTITION BY file_id ORDER BY byte_offset))
        - epoch(real_time))::BIGINT AS seconds_behind
FROM {{parsed_lines}}
QUALIFY seconds_behind > 0

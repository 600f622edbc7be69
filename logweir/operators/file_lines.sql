-- The lines of the log files, stripped of Unicode white space.
SELECT file_id, byte_offset,
       regexp_replace(line, '^[[:space:]\x{85}\p{Z}]+|[[:space:]\x{85}\p{Z}]+$', '', 'g') AS line
FROM log_lines

WITH frames AS {{file_frames}}
SELECT file_id, message_no, len(lines) AS line_count,
       NULL::VARCHAR AS msg_key, array_to_string(lines, ' || ') AS msg_value
FROM frames
UNION ALL
SELECT file_id, count(*), 0, 'Stop', 'Bye....'
FROM frames
GROUP BY file_id

-- Each file's stripped lines in runs of 1000.
SELECT file_id, line_no // 1000 AS message_no, list(line ORDER BY line_no) AS lines
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) - 1 AS line_no
      FROM {{file_lines}})
GROUP BY ALL

WITH lines AS {{message_lines}},
line_counts AS (
    SELECT topic, partition_no, count(*) AS line_count, count(real_time) AS records
    FROM {{parsed_lines}}
    GROUP BY ALL),
message_counts AS (
    SELECT topic, partition_no, count(*) AS messages,
           count(*) FILTER (msg_key = 'Stop'::BLOB) AS end_markers, max(offset_no) AS last_offset
    FROM log_messages
    GROUP BY ALL)
SELECT topic, partition_no, messages, end_markers,
       coalesce(line_count, 0) AS line_count, coalesce(records, 0) AS records, last_offset
FROM message_counts LEFT JOIN line_counts USING (topic, partition_no)

WITH lines AS {{message_lines}}
SELECT topic, partition_no, offset_no, piece_no, line,
       CASE WHEN msg_key = 'Stop'::BLOB THEN 'end_marker'
            WHEN regexp_full_match(line, '[[:space:]]*') THEN 'blank'
            WHEN log_time = '' THEN 'no_time'
            ELSE 'bad_time' END AS reason
FROM {{parsed_lines}}
WHERE real_time IS NULL

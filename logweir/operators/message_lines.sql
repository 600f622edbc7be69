-- The lines packed in the topic's messages.
SELECT topic, partition_no, offset_no, msg_key, msg_time,
       (generate_subscripts(pieces, 1) - 1)::INTEGER AS piece_no, unnest(pieces) AS line
FROM (SELECT *, string_split(decode(msg_value), ' || ') AS pieces FROM log_messages)

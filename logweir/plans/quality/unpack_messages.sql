SELECT topic, partition_no, offset_no, piece_no, line FROM {{message_lines}}

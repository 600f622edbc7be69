-- The records in the topic's messages.
WITH lines AS {{message_lines}}
SELECT * FROM {{parsed_lines}} WHERE real_time IS NOT NULL

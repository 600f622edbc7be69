SELECT *, value_bytes / nullif(avg(value_bytes) OVER (PARTITION BY topic), 0) AS relative_load
FROM (
    SELECT topic, partition_no, count(*) AS messages, sum(bytes)::BIGINT AS value_bytes,
           max(bytes) AS largest_message_bytes
    FROM (SELECT *, coalesce(octet_length(msg_value), 0) AS bytes FROM log_messages)
    GROUP BY ALL)

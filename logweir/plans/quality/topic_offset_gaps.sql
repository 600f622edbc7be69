SELECT topic, partition_no,
       lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) + 1
           AS first_missing,
       offset_no - 1 AS last_missing, offset_no - first_missing AS missing
FROM log_messages
QUALIFY missing > 0

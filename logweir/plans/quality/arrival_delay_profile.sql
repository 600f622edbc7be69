WITH delays AS (
    SELECT make_timestamp(epoch_us(msg_time))::DATE AS sent_date,
           (floor(epoch(msg_time)) - epoch(real_time))::BIGINT AS delay
    FROM {{message_records}})
SELECT sent_date,
       CASE WHEN delay < 0 THEN 'early' WHEN delay < 60 THEN 'minute' WHEN delay < 3600 THEN 'hour'
            WHEN delay < 86400 THEN 'day' ELSE 'later' END AS delay_band,
       count(*) AS records, max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL

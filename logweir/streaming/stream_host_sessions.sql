WITH requests AS (SELECT * FROM {{message_records}} WHERE host <> '')
SELECT host, min(real_time) AS start_time, max(real_time) AS end_time, count(*) AS requests
FROM {{numbered_sessions}}
GROUP BY host, session_no

WITH windowed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, real_time) - to_minutes(unnest([0, 5])) AS window_start,
           status
    FROM {{message_records}})
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS requests,
       count(*) FILTER (status = 404 OR status BETWEEN 500 AND 599) AS errors,
       errors / requests AS error_share
FROM windowed
GROUP BY window_start
HAVING errors >= 5 AND errors * 4 >= requests

SELECT host, count(*) AS requests, max(last_minute) AS peak_requests,
       first(real_time ORDER BY last_minute DESC, real_time) AS peak_time,
       count(*) FILTER (last_minute > 60) AS over_limit_requests
FROM (SELECT *, count(*) OVER (PARTITION BY host ORDER BY epoch_second RANGE 59 PRECEDING)
                 AS last_minute
      FROM {{timed_records}}
      WHERE host <> '')
GROUP BY host

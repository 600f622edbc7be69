SELECT real_time::DATE AS log_date, endpoint, count(*) AS requests,
       count(*) FILTER (status = 404) AS not_found, max(real_time) AS last_seen
FROM (SELECT real_time, endpoint, status FROM {{timed_records}}
      UNION ALL
      SELECT real_time, endpoint, status FROM {{message_records}})
GROUP BY ALL

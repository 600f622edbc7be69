SELECT endpoint, min(real_time) AS first_seen, count(*) AS requests,
       count(*) FILTER (status = 404) AS not_found
FROM {{message_records}}
WHERE endpoint <> '' AND endpoint NOT IN (SELECT endpoint FROM log_records)
GROUP BY ALL

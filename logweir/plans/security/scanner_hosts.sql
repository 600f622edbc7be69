SELECT host, count(*) AS requests, count(*) FILTER (status = 404) AS not_found,
       count(DISTINCT endpoint) FILTER (status = 404) AS missing_endpoints,
       not_found / requests AS not_found_share,
       min(real_time) AS first_seen, max(real_time) AS last_seen
FROM {{timed_records}}
WHERE host <> ''
GROUP BY host
HAVING missing_endpoints >= 10 AND not_found * 2 >= requests

SELECT endpoint, last_success, min(real_time) AS first_failure, max(real_time) AS last_failure,
       count(*) AS failures, count(DISTINCT nullif(host, '')) AS hosts
FROM (SELECT *, max(real_time) FILTER (status BETWEEN 200 AND 299 OR status = 304)
                    OVER (PARTITION BY endpoint) AS last_success
      FROM {{timed_records}})
WHERE endpoint <> '' AND status = 404 AND real_time > last_success
GROUP BY ALL
HAVING failures >= 3

WITH counts AS (
    SELECT log_date - dayofweek(log_date)::INTEGER AS week_start, endpoint, count(*) AS hits
    FROM {{timed_records}}
    GROUP BY ALL),
changes AS (
    SELECT week_start, endpoint, coalesce(hits, 0) AS requests,
           coalesce(earlier_hits, 0) AS previous_requests, requests - previous_requests AS delta,
           CASE WHEN delta > 0 THEN 'up' ELSE 'down' END AS direction
    FROM counts
    FULL JOIN (SELECT week_start + 7 AS week_start, endpoint, hits AS earlier_hits FROM counts)
        USING (week_start, endpoint))
SELECT week_start, direction,
       (row_number() OVER (PARTITION BY week_start, direction ORDER BY abs(delta) DESC,
       endpoint))::INTEGER AS rank,
       endpoint, requests, previous_requests, delta
FROM changes
WHERE delta <> 0
  AND week_start IN (SELECT week_start FROM counts)
  AND week_start - 7 IN (SELECT week_start FROM counts)
QUALIFY rank <= 10

SELECT endpoint, count(*) AS downloads, count(*) FILTER (pause <= 3600) AS repeats,
       (sum(content_size) FILTER (pause <= 3600))::BIGINT AS repeated_bytes
FROM (
    SELECT *, epoch_second - lag(epoch_second) OVER in_time AS pause
    FROM {{timed_records}}
    WHERE host <> '' AND endpoint <> '' AND status = 200 AND content_size > 0
    WINDOW in_time AS (PARTITION BY host, endpoint, content_size ORDER BY epoch_second))
GROUP BY endpoint
HAVING repeats > 0

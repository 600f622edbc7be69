WITH seconds AS (
    SELECT DISTINCT host, endpoint, epoch_second
    FROM {{timed_records}}
    WHERE host <> '' AND endpoint <> ''),
pauses AS (
    SELECT host, endpoint, epoch_second - lag(epoch_second) OVER in_time AS pause
    FROM seconds
    WINDOW in_time AS (PARTITION BY host, endpoint ORDER BY epoch_second)),
judged AS (
    SELECT *, quantile_disc(pause, 0.5) OVER (PARTITION BY host, endpoint) AS middle,
           abs(pause - middle) <= 0.25 * middle AS is_regular
    FROM pauses
    WHERE pause IS NOT NULL)
SELECT host, endpoint, floor(avg(pause) FILTER (is_regular) + 0.5)::BIGINT AS period_seconds,
       count(*) AS intervals, count(*) FILTER (is_regular) / count(*) AS regularity
FROM judged
GROUP BY host, endpoint
HAVING sum(pause) >= 100 AND intervals >= 10 AND regularity >= 0.8

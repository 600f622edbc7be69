-- The hours that lie over six median absolute deviations from their weekday and hour's median.
WITH timed AS {{timed_records}},
hours AS (
    SELECT unnest(range(min(log_date)::TIMESTAMP, max(log_date) + INTERVAL 1 DAY, INTERVAL 1 HOUR))
           AS hour_start
    FROM timed),
counts AS (
    SELECT hour_start, strftime(hour_start, '%a %H') AS peers, count(real_time) AS requests
    FROM hours LEFT JOIN timed ON date_trunc('hour', real_time) = hour_start
    GROUP BY ALL)
SELECT hour_start, requests, usual,
       median(abs(requests - usual)) OVER (PARTITION BY peers) AS spread,
       CASE WHEN requests > usual THEN 'spike' ELSE 'drop' END AS direction
FROM (SELECT *, median(requests) OVER (PARTITION BY peers) AS usual FROM counts)
QUALIFY abs(requests - usual) > 6 * greatest(spread, 1)

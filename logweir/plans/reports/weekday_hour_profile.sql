WITH per_endpoint AS (
    SELECT strftime(real_time, '%a') AS day_of_week, hour(real_time)::INTEGER AS hour_of_day,
           endpoint,
           count(*) AS hits, count(*) FILTER (status = 404) AS misses
    FROM {{timed_records}}
    GROUP BY 1, 2, 3),
grid AS (
    SELECT ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][cell // 24 + 1] AS day_of_week,
           (cell % 24)::INTEGER AS hour_of_day
    FROM range(168) AS cells(cell))
SELECT day_of_week, hour_of_day,
       coalesce(sum(hits), 0)::BIGINT AS requests, coalesce(sum(misses), 0)::BIGINT AS not_found,
       sum(misses) / sum(hits) AS not_found_share,
       first(endpoint ORDER BY hits DESC, endpoint) AS top_endpoint
FROM grid LEFT JOIN per_endpoint USING (day_of_week, hour_of_day)
GROUP BY ALL

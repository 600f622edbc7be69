WITH requests AS (SELECT * FROM {{timed_records}} WHERE host <> ''),
session_days AS (
    SELECT min(real_time) AS start_time, max(real_time) AS end_time,
           unnest(generate_series(min(log_date)::TIMESTAMP, max(real_time), INTERVAL 1 DAY))
               AS midnight
    FROM {{numbered_sessions}}
    GROUP BY host, session_no),
-- The number of open sessions can only rise at midnight or when one starts.
moments AS (
    SELECT midnight, greatest(start_time, midnight) AS moment, count(*) AS opened
    FROM session_days
    GROUP BY ALL),
loads AS (
    SELECT midnight, moment, opened, count(*) AS open_sessions
    FROM moments JOIN session_days USING (midnight)
    WHERE moment BETWEEN start_time AND end_time
    GROUP BY ALL)
SELECT midnight::DATE AS log_date, sum(opened)::BIGINT AS sessions,
       max(open_sessions) AS peak_sessions,
       first(moment ORDER BY open_sessions DESC, moment) AS peak_time
FROM loads
GROUP BY ALL

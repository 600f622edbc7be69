WITH requests AS (SELECT * FROM {{timed_records}} WHERE host <> '' AND endpoint <> ''),
sessions AS (
    SELECT list(endpoint ORDER BY real_time, endpoint) AS pages,
           count(DISTINCT endpoint) = 1 AS bounced
    FROM {{numbered_sessions}}
    GROUP BY host, session_no)
SELECT endpoint, count(*) FILTER (is_entry) AS entries, count(*) FILTER (NOT is_entry) AS exits,
       count(*) FILTER (is_entry AND bounced) AS bounces,
       bounces / nullif(entries, 0) AS bounce_rate
FROM (SELECT unnest([pages[1], pages[-1]]) AS endpoint, unnest([true, false]) AS is_entry, bounced
      FROM sessions)
GROUP BY endpoint

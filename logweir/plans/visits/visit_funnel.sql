WITH RECURSIVE requests AS (SELECT * FROM {{timed_records}} WHERE host <> ''),
visits AS MATERIALIZED {{numbered_sessions}},
steps(step_no, pattern) AS (
    VALUES (1, '/search'), (2, '/library/.*/'), (3, '/library/.*/index\.htm'),
           (4, '/library/.*\.pdf')),
matches AS MATERIALIZED (
    SELECT host, session_no, step_no, real_time
    FROM visits, steps
    WHERE regexp_full_match(regexp_extract(endpoint, '^[^?#]*'), pattern)),
reached(host, session_no, log_date, step_no, reached_at) AS (
    SELECT host, session_no, min(log_date), 0, '-infinity'::TIMESTAMP
    FROM visits
    GROUP BY host, session_no
    UNION ALL
    SELECT host, session_no, log_date, matches.step_no, min(real_time)
    FROM reached JOIN matches USING (host, session_no)
    WHERE matches.step_no = reached.step_no + 1 AND real_time > reached_at
    GROUP BY ALL),
counts AS (
    SELECT log_date, step_no, count(host) AS sessions
    FROM (SELECT DISTINCT log_date, unnest([0, 1, 2, 3, 4]) AS step_no FROM reached)
    LEFT JOIN reached USING (log_date, step_no)
    GROUP BY ALL)
SELECT *,
       sessions / nullif(lag(sessions) OVER (PARTITION BY log_date ORDER BY step_no), 0)
           AS conversion
FROM counts
QUALIFY step_no > 0

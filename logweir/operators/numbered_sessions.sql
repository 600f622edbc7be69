-- The rows of the enclosing query's "requests", with each host's sessions numbered from 1.
SELECT *, (sum(CASE WHEN pause <= 1800 THEN 0 ELSE 1 END) OVER in_time)::BIGINT AS session_no
FROM (SELECT *, epoch(real_time - lag(real_time) OVER each_host) AS pause
      FROM requests
      WINDOW each_host AS (PARTITION BY host ORDER BY real_time))
WINDOW in_time AS (PARTITION BY host ORDER BY real_time)

SELECT *, 1 - server_errors / requests AS availability,
       100 * server_errors / requests AS burn_rate,
       100 * sum(server_errors) OVER four_weeks / sum(requests) OVER four_weeks AS budget_used
FROM (
    SELECT log_date, count(*) AS requests,
           count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
    FROM {{timed_records}}
    GROUP BY log_date)
WINDOW four_weeks AS (ORDER BY log_date RANGE INTERVAL 27 DAY PRECEDING)

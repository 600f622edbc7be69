WITH activity AS (
    SELECT host, log_date - dayofweek(log_date)::INTEGER AS active_week
    FROM {{timed_records}}
    WHERE host <> ''),
cohorts AS (
    SELECT host, min(active_week) AS cohort_week,
           count(*) OVER (PARTITION BY min(active_week)) AS cohort_hosts
    FROM activity
    GROUP BY host)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT host) AS active_hosts, cohort_hosts, active_hosts / cohort_hosts AS retention
FROM activity JOIN cohorts USING (host)
GROUP BY cohort_week, active_week, cohort_hosts

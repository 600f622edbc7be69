WITH slotted AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, real_time) AS slot, host,
           coalesce(status BETWEEN 500 AND 599, false) AS failed
    FROM {{timed_records}}),
bad_slots AS (
    SELECT slot, slot - to_minutes(5 * row_number() OVER (ORDER BY slot)) AS incident
    FROM slotted
    GROUP BY slot
    HAVING count(*) FILTER (failed) >= 5 AND count(*) FILTER (failed) * 5 >= count(*))
SELECT min(slot) AS start_time, max(slot) + INTERVAL 5 MINUTE AS end_time, count(*) AS requests,
       count(*) FILTER (failed) AS server_errors,
       count(DISTINCT nullif(host, '')) FILTER (failed) AS hosts_hit
FROM slotted JOIN bad_slots USING (slot)
GROUP BY incident

WITH lines AS (SELECT unnest(string_split(line, ' || ')) AS line FROM {{file_lines}}),
offered AS (
    SELECT host, log_time, http_method, endpoint, protocol, status, content_size, day_of_week
    FROM {{parsed_lines}}
    WHERE real_time IS NOT NULL),
added AS (
    SELECT * FROM offered
    EXCEPT ALL
    SELECT host, log_time, http_method, endpoint, protocol, status, content_size, day_of_week
    FROM log_records)
SELECT {{real_date}} AS log_date,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'offered') AS rows_offered,
       count(*) FILTER (kind = 'added') AS rows_added,
       count(*) FILTER (kind <> 'offered') AS rows_after
FROM (SELECT log_time, 'before' AS kind FROM log_records
      UNION ALL SELECT log_time, 'offered' FROM offered
      UNION ALL SELECT log_time, 'added' FROM added)
GROUP BY ALL

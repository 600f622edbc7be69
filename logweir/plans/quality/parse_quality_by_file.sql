WITH lines AS {{file_lines}}
SELECT file_id, count(*) AS line_count, count(*) FILTER (line = '') AS blank_lines,
       count(real_time) AS records, count(real_time) / count(*) AS record_share,
       count(real_time) FILTER (host = '') AS no_host,
       count(real_time) FILTER (http_method = '') AS no_request,
       count(real_time) FILTER (status IS NULL) AS no_status,
       count(real_time) FILTER (NOT regexp_matches(line, '[[:space:]]\d+$')) AS no_size
FROM {{parsed_lines}}
GROUP BY ALL

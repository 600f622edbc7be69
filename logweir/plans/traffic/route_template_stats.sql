WITH segmented AS (
    SELECT *, [CASE WHEN regexp_full_match(segment, '[0-9]+') THEN '{id}' ELSE segment END
               FOR segment IN string_split(regexp_extract(endpoint, '^[^?#]*'), '/')] AS segments
    FROM log_records)
SELECT array_to_string(
           list_append(array_pop_back(segments), regexp_replace(segments[-1], '(?s)^.+\.', '*.')),
           '/') AS route,
       count(*) AS requests, count(DISTINCT endpoint) AS endpoints,
       count(*) FILTER (status = 404) AS not_found,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, avg(content_size) AS avg_size
FROM segmented
GROUP BY ALL

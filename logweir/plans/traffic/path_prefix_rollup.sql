WITH paths AS (
    SELECT regexp_extract(endpoint, '^[^?#]*') AS path, string_split(path, '/') AS segments,
           status, content_size
    FROM log_records
    WHERE starts_with(endpoint, '/'))
SELECT array_to_string(segments[1:slashes], '/') || '/' AS folder, (slashes - 1)::INTEGER AS depth,
       count(*) AS requests, count(DISTINCT path) AS paths,
       count(*) FILTER (status = 404) AS not_found,
       sum(coalesce(content_size, 0))::BIGINT AS total_bytes
FROM (SELECT *, unnest(range(1, len(segments))) AS slashes FROM paths)
GROUP BY ALL

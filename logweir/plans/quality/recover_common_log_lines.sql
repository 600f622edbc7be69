WITH matched AS (
    SELECT file_id, byte_offset,
           unnest(regexp_extract(
               line,
               replace('^(\S+) \S+ \S+ \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d) '
                       || '([+-])(\d\d)(\d\d)\] '
                       || '"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)( "([^"]*)" "([^"]*)")?$',
                       '\S', '[^[:space:]]'),
               ['host', 'stamp', 'sign', 'zone_hours', 'zone_minutes', 'http_method', 'endpoint',
                'protocol', 'status', 'size', 'combined', 'referrer', 'user_agent']))
    FROM {{file_lines}}),
timed AS (
    SELECT *, try_strptime(stamp, '%d/%b/%Y:%H:%M:%S') AS local_time,
           TRY_CAST(sign || zone_hours AS INTEGER) * 60
               + TRY_CAST(sign || zone_minutes AS INTEGER) AS minutes_ahead,
           local_time - to_minutes(minutes_ahead) AS utc_time
    FROM matched)
SELECT file_id, byte_offset, host, strftime(utc_time, '%Y-%m-%d %H:%M:%S') AS log_time,
       http_method, endpoint, protocol, status::INTEGER AS status,
       CASE WHEN size <> '-' THEN TRY_CAST(size AS BIGINT) END AS content_size,
       strftime(utc_time, '%a') AS day_of_week,
       CASE WHEN combined <> '' THEN referrer END AS referrer,
       CASE WHEN combined <> '' THEN user_agent END AS user_agent
FROM timed
WHERE strftime(local_time, '%d/%b/%Y:%H:%M:%S') = stamp
  AND zone_minutes < '60' AND abs(minutes_ahead) <= 18 * 60

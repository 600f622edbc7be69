-- The rows of the enclosing query's "lines", with the record fields and the real time, if any.
SELECT *, strftime(real_time, '%a') AS day_of_week
FROM (
    SELECT *, CASE WHEN strftime(TRY_CAST(log_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = log_time
                   THEN TRY_CAST(log_time AS TIMESTAMP) END AS real_time
    FROM (
        SELECT *,
               regexp_extract(line, '^([^[:space:]]+\.[^[:space:]]{2,})[[:space:]]', 1) AS host,
               regexp_extract(line, '\[(\d{4}-\d\d-\d\d[[:space:]]\d\d:\d\d:\d\d)\]', 1)
                   AS log_time,
               unnest(regexp_extract(
                   line, '"([^[:space:]]+)[[:space:]]([^[:space:]]+)[[:space:]]*([^[:space:]]*)"',
                   ['http_method', 'endpoint', 'protocol'])),
               TRY_CAST(regexp_extract(line, '[[:space:]](\d{3})[[:space:]]', 1) AS INTEGER)
                   AS status,
               TRY_CAST(regexp_extract(
                   line, '[[:space:]](\d+)(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) AS BIGINT)
                   AS content_size
        FROM lines))

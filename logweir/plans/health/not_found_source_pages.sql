WITH requests AS (SELECT * FROM {{timed_records}} WHERE host <> '' AND endpoint <> ''),
pages AS (SELECT host, epoch_second, min(endpoint) AS endpoint FROM requests
          WHERE status = 200 GROUP BY ALL),
misses AS (SELECT * FROM requests WHERE status = 404)
SELECT pages.endpoint AS source_endpoint, misses.endpoint AS missing_endpoint,
       count(*) AS not_found, count(DISTINCT misses.host) AS hosts
FROM misses ASOF JOIN pages ON misses.host = pages.host AND misses.epoch_second > pages.epoch_second
WHERE misses.epoch_second - pages.epoch_second <= 1800
GROUP BY ALL
